"""Main text of web pages: boosted trees judge each element, one pass over the tree decides for all.

On its own, each element's chance of holding main text could contradict that of
the elements around it.  Decoding allows one pattern on the way down from the
page to any text: elements around the article, then elements of the article,
then, perhaps, foreign elements inside it, such as an advert, with all they
hold.  Among all choices of that pattern the likeliest is taken.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.llm.boosted_trees import BoostedTrees, fit_trees
from candlewick.llm.page_samples import sample_pages
from candlewick.llm.page_tree import Page, name_tokens, node_features, parse_page
from candlewick.llm.tables import whole_text

#: Pages whose elements are judged together.
BATCH_PAGES = 64


@dataclass(frozen=True)
class MainTextModel:
    """How much each tag and attribute name speaks for main text, and the trees over element features."""

    names: dict[str, float]
    trees: BoostedTrees


def _labels(page: Page) -> np.ndarray:
    """1 for elements of the article, read from the marks of a sample page."""
    label = np.zeros(len(page.tags))
    for i in range(1, len(label)):
        marks = page.attributes[i]
        label[i] = 0 if "data-other" in marks else 1 if "data-main" in marks else label[page.parents[i]]
    return label


def fit_main_text_model(pages: int = 1500) -> MainTextModel:
    """Learn from invented pages; the same number gives the same model."""
    parsed = [parse_page(html) for html in sample_pages(pages)]
    labels = [_labels(page) for page in parsed]
    seen: dict[str, np.ndarray] = {}
    for page, label in zip(parsed, labels):
        for i in range(len(label)):
            for token in name_tokens(page, i):
                seen.setdefault(token, np.full(2, 2.0))[int(label[i])] += 1
    names = {token: float(np.log(n[1] / n[0])) for token, n in seen.items()}
    rows = np.vstack([node_features(page, names) for page in parsed])
    return MainTextModel(names, fit_trees(rows, np.concatenate(labels)))


def choose_elements(page: Page, chance: np.ndarray) -> np.ndarray:
    """Whether each element belongs to the article, by the likeliest choice without contradictions."""
    n = len(chance)
    yes, no = np.log(np.clip(chance, 1e-6, 1)), np.log(np.clip(1 - chance, 1e-6, 1))
    # The best sums for each element and all below it, when it is around, of, or foreign within the article.
    around, of, foreign = no.tolist(), yes.tolist(), no.tolist()
    parents = page.parents
    for i in range(n - 1, 0, -1):
        up, a, o, f = parents[i], around[i], of[i], foreign[i]
        around[up] += a if a > o else o
        of[up] += o if o > f else f
        foreign[up] += f
    state = [0] * n
    for i in range(1, n):
        up = state[parents[i]]
        state[i] = int(of[i] > around[i]) if up == 0 else 1 + int(foreign[i] > of[i]) if up == 1 else 2
    return np.array(state) == 1


def chosen_text(page: Page, chosen: np.ndarray) -> str:
    """Texts of the chosen elements: single spaces within a block, one line for each block, in page order."""
    blocks: list[str] = []
    parts: list[str] = []
    for piece in [*page.texts, None]:
        if piece is None:
            if block := " ".join("".join(parts).split()):
                blocks.append(block)
            parts = []
        elif chosen[piece[0]]:
            parts.append(piece[1])
    return "\n".join(blocks)


def extract_texts(pages: list[str], model: MainTextModel) -> list[str]:
    """Main text of each page."""
    parsed = [parse_page(html) for html in pages]
    if not parsed:
        return []
    rows = [node_features(page, model.names) for page in parsed]
    chances = np.split(model.trees.probability(np.vstack(rows)), np.cumsum([len(r) for r in rows])[:-1])
    return [chosen_text(page, choose_elements(page, chance)) for page, chance in zip(parsed, chances)]


def extract_main_text(pages: DataFrame, model: MainTextModel, html: str = "html", text: str = "text") -> DataFrame:
    """Append ``text``, the main text of each whole page in ``html``.

    Pages that are null, empty or without an article get the empty text.
    """

    @F.pandas_udf("string")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            found: list[str] = []
            for i in range(0, len(batch), BATCH_PAGES):
                found += extract_texts(batch.iloc[i:i + BATCH_PAGES].tolist(), model)
            yield pd.Series(found, dtype=object)

    return pages.withColumn(text, run(whole_text(html)))
