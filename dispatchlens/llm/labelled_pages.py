"""A small synthetic labelled dataset for training content extraction when users have no labels.

Pages are built from common site components in three markup styles: semantic elements, descriptive
class names, and plain containers. The tree uses only structural features, so words are placeholders.
"""

from __future__ import annotations

import random
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from dispatchlens.llm.frames import SEED

STYLES = SEMANTIC, NAMED, BARE = "semantic", "named", "bare"
PARAGRAPH_FORMS = ["<p>{}</p>"] * 5 + [
    "<div>{}</div>",
    "<div><p>{}</p></div>",
    "{}<br><br>",
]


def generate_labelled_pages(
    spark: SparkSession, count: int = 360, seed: int = SEED
) -> DataFrame:
    """Generate ``count`` rows, each with a page's ``html`` and its main content as ``text``."""
    rng = random.Random(seed)
    pages = [_PageGenerator(rng, STYLES[i % len(STYLES)]).row() for i in range(count)]
    return spark.createDataFrame(pa.Table.from_pylist(pages)).coalesce(1)


class _PageGenerator:
    def __init__(self, rng: random.Random, style: str):
        self.rng = rng
        self.style = style
        self.paragraph_form = rng.choice(PARAGRAPH_FORMS)
        self.main_lines: list[str] = []

    def row(self) -> dict[str, str]:
        above = self.some(
            self.notice, self.masthead, self.menu, self.trail, self.advert
        )
        below = self.some(self.sharing, self.related, self.comments, self.form)
        columns = [
            self.part("main", "content", self.article() + below),
            self.some(self.sidebar),
        ]
        self.rng.shuffle(columns)
        body = above + "".join(columns) + self.some(self.advert, self.footer)
        return {
            "html": f"<html><body>{body}</body></html>",
            "text": "\n".join(self.main_lines),
        }

    def article(self) -> str:
        # Without markup, a very short article is indistinguishable from short boilerplate.
        block_counts = [3, 5, 8, 14] if self.style == BARE else [0, 1, 1, 3, 8, 14]
        rare_builders = [
            self.subheading,
            self.items,
            self.quote,
            self.table,
            self.citations,
        ]
        builders = [self.paragraph] * 12 + [self.short_line] * 3 + rare_builders
        sampled_builders = self.rng.choices(builders, k=self.rng.choice(block_counts))
        body = [builder() for builder in sampled_builders]
        if self.style == BARE:
            body += [self.paragraph(), self.paragraph()]
        if len(body) > 2:
            body += [self.some(self.advert), self.some(self.sharing)]
        self.rng.shuffle(body)
        title = self.main("h1", self.words(1, 12))
        if self.style != SEMANTIC and len(body) > 4 and self.rng.random() < 0.3:
            body = [self.part("div", "entry", self.paragraph() + "".join(body))]
        return self.part("article", "post", title + "".join(body))

    def paragraph(self) -> str:
        before = self.words(6, 50)
        link = self.words(1, 6)
        after = self.words(4, 40)
        self.main_lines.append(f"{before} {link} {after}")
        tag = self.rng.choice(["a", "em", "b"])
        return self.paragraph_form.format(f"{before} <{tag}>{link}</{tag}> {after}")

    def citations(self) -> str:
        pairs = [
            (self.words(2, 6), self.words(1, 6)) for _ in range(self.rng.randint(1, 5))
        ]
        self.main_lines.append(" ".join(map(" ".join, pairs)))
        return self.paragraph_form.format(
            " ".join(f"{text} <a>{link}</a>" for text, link in pairs)
        )

    def table(self) -> str:
        def build_row() -> str:
            return (
                "<tr>"
                + self.main("td", self.words(1, 4))
                + self.main("td", self.words(1, 6))
            )

        return f"{self.paragraph()}<table>{self.several(build_row)}</table>{self.paragraph()}"

    def short_line(self) -> str:
        return self.main("p", self.words(1, 9))

    def subheading(self) -> str:
        return self.main("h2", self.words(1, 7)) + self.paragraph()

    def items(self) -> str:
        return f"<ul>{self.several(lambda: self.main('li', self.words(1, 14)))}</ul>"

    def quote(self) -> str:
        return self.main("blockquote", self.words(5, 40))

    def notice(self) -> str:
        inner_html = f"<p>{self.words(8, 35)} {self.some(self.link)}</p>"
        return self.part("div", "cookie-notice", inner_html)

    def masthead(self) -> str:
        tag = self.rng.choice(["h1", "div"])
        inner_html = f"<{tag}>{self.link()}</{tag}><p>{self.words(2, 9)}</p>"
        return self.part("header", "header", inner_html)

    def menu(self) -> str:
        return self.part("nav", "menu", self.link_list(2))

    def trail(self) -> str:
        return self.part(
            "nav", "breadcrumb", f"{self.link()} / {self.link()} / {self.words(1, 4)}"
        )

    def advert(self) -> str:
        return self.part("div", "ad", f"{self.words(2, 20)} {self.some(self.link)}")

    def sharing(self) -> str:
        return self.part(
            "div", self.rng.choice(["share", "links"]), self.several(self.link)
        )

    def related(self) -> str:
        return self.part(
            "aside", "related", f"<h3>{self.words(1, 3)}</h3>{self.link_list(10)}"
        )

    def sidebar(self) -> str:
        about_html = f"<h3>{self.words(1, 3)}</h3><p>{self.words(8, 40)}</p>"
        return self.part("aside", "sidebar", about_html + self.link_list(5))

    def comments(self) -> str:
        def build_comment() -> str:
            body = f"<p>{self.some(self.link)} {self.words(1, 4)}</p><p>{self.words(3, 45)}</p>"
            return self.part("article", "comment", body)

        inner_html = f"<h3>{self.words(1, 3)}</h3>{self.several(build_comment)}"
        return self.part("section", "comments", inner_html)

    def form(self) -> str:
        return f"<form><p>{self.words(4, 20)}</p><label>{self.words(1, 2)}</label><input></form>"

    def footer(self) -> str:
        links = self.some(lambda: f"<p>{self.several(self.link)}</p>")
        return self.part("footer", "footer", f"{links}<p>{self.words(3, 30)}</p>")

    def part(self, tag: str, css_class: str, inner_html: str) -> str:
        """Render a page section. In every style, some boilerplate sections are plain divs."""
        is_peripheral = tag != "main" and css_class not in (
            "post",
            "entry",
            "comment",
            "ad",
        )
        if self.style == BARE or (
            is_peripheral and css_class != "comments" and self.rng.random() < 0.2
        ):
            return f"<div>{inner_html}</div>"
        tag = tag if self.style == SEMANTIC else "div"
        return f'<{tag} class="{css_class}">{inner_html}</{tag}>'

    def main(self, tag: str, text: str) -> str:
        self.main_lines.append(text)
        return f"<{tag}>{text}</{tag}>"

    def link_list(self, max_words: int) -> str:
        return f"<ul>{self.several(lambda: f'<li>{self.link(max_words)}</li>')}</ul>"

    def link(self, max_words: int = 3) -> str:
        return f'<a href="/">{self.words(1, max_words)}</a>'

    def words(self, min_words: int, max_words: int) -> str:
        count = self.rng.randint(min_words, max_words)
        return " ".join(f"w{self.rng.randrange(10**6)}" for _ in range(count))

    def several(self, builder: Callable[[], str]) -> str:
        return " ".join(builder() for _ in range(self.rng.randint(2, 6)))

    def some(self, *builders: Callable[[], str]) -> str:
        return "".join(builder() for builder in builders if self.rng.random() < 0.6)
