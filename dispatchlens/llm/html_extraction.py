"""Extract the main text from HTML by classifying each text block with a decision tree.

Features follow Kohlschütter et al. (2010): word counts and link densities of each block and its
neighbours, plus signals from the surrounding markup. Each page is processed by the task that
reads it.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dispatchlens.llm.arrays import map_shards
from dispatchlens.llm.frames import SEED, use_small_arrow_batches
from dispatchlens.llm.html_blocks import block_features, extract_text_blocks
from dispatchlens.storage.scratch import materialize, scratch_path


class BlockTree(NamedTuple):
    """A decision tree stored as per-node arrays. Node 0 is the root; leaves have ``left`` < 0."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    is_main: np.ndarray

    def classify(self, features: np.ndarray) -> np.ndarray:
        """Predict whether each row of ``features`` is a main-text block."""
        nodes = np.zeros(len(features), np.int64)
        while len(rows := np.flatnonzero(self.left[nodes] >= 0)):
            active_nodes = nodes[rows]
            goes_left = (
                features[rows, self.feature[active_nodes]]
                <= self.threshold[active_nodes]
            )
            nodes[rows] = np.where(
                goes_left, self.left[active_nodes], self.right[active_nodes]
            )
        return self.is_main[nodes]


def train_block_tree(labelled_pages: DataFrame, max_depth: int = 8) -> BlockTree:
    """Train a decision tree on a small table of ``html`` and its main ``text``, one block per line.

    Rows with a null in either column are dropped. Raises ValueError if there are no text blocks.
    """

    def label_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for page in (page for batch in batches for page in batch.to_pylist()):
            blocks, main_lines = extract_text_blocks(page["html"]), set(
                page["text"].split("\n")
            )
            labels = [float(block.text in main_lines) for block in blocks]
            if blocks:
                yield pa.record_batch(
                    {"features": list(block_features(blocks)), "label": labels}
                )

    pages = labelled_pages.select("html", "text").dropna()
    blocks = materialize(
        pages.mapInArrow(label_blocks, "features array<double>, label double"), "blocks"
    )
    if blocks.isEmpty():
        raise ValueError("the labelled pages hold no text block")
    classifier = DecisionTreeClassifier(
        maxDepth=max_depth, minInstancesPerNode=3, maxBins=64, seed=SEED
    )
    model = classifier.fit(blocks.withColumn("features", array_to_vector("features")))

    # Save the model and read it back to access its nodes through a public API.
    path = scratch_path(labelled_pages.sparkSession, "block-tree")
    model.save(path)
    nodes = labelled_pages.sparkSession.read.parquet(f"{path}/data").select(
        "id",
        "split.featureIndex",
        F.get("split.leftCategoriesOrThreshold", 0),
        "leftChild",
        "rightChild",
        F.col("prediction") == 1,
    )
    return BlockTree(
        *(column.to_numpy() for column in nodes.toArrow().sort_by("id").columns[1:])
    )


def extract_main_text(pages: DataFrame, tree: BlockTree) -> DataFrame:
    """Extract the main ``text`` from each full ``html`` page, one block per line in page order.

    Pages that are null, empty or have no main text produce an empty string. Rows are processed
    independently, so duplicates get identical results and an empty input returns no rows. An
    existing ``text`` column is overwritten; all other columns are preserved.
    """
    use_small_arrow_batches(pages.sparkSession)

    def extract_shard(shard: pa.Array) -> pa.Array:
        parsed_pages = [extract_text_blocks(page) for page in shard.to_pylist()]
        predictions = iter(
            tree.classify(np.concatenate([*map(block_features, parsed_pages)])).tolist()
        )
        main_blocks = (
            compress(blocks, islice(predictions, len(blocks)))
            for blocks in parsed_pages
        )
        return pa.array(
            ["\n".join(block.text for block in blocks) for blocks in main_blocks],
            pa.string(),
        )

    return pages.withColumn("text", map_shards(F.col("html"), extract_shard, "string"))
