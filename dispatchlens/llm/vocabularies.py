"""Locate and read public tokenizer vocabulary files. They are read only on the driver."""

from __future__ import annotations

import base64
import os
from pathlib import Path

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"
SCORED_PIECES = "piece_bpe_32k.model"


def resolve_tokenizer_file(name: str, directory: str | None = None) -> Path:
    """Return the path to ``name`` in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not directory:
        raise ValueError(
            f"pass the folder that holds {name}, or set {TOKENIZER_DIR_ENV_VAR}"
        )
    return Path(directory, name)


def read_byte_pieces(rank_file: Path | str) -> list[str]:
    """Read the pieces of a tiktoken rank file, decoded as Latin-1 (one character per byte)."""
    entries = (
        line.rpartition(b" ")[0] for line in Path(rank_file).read_bytes().splitlines()
    )
    return [
        piece.decode("latin-1") for piece in map(base64.b64decode, entries) if piece
    ]
