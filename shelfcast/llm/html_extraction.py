"""Extract the main text of web pages by classifying blocks with a recurrent labeller."""

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, lit, octet_length, pmod, xxhash64

from shelfcast.llm.arrays import slice_by_bytes
from shelfcast.llm.block_labeller import BlockLabeller, fit_labeller
from shelfcast.llm.frames import text_or_empty
from shelfcast.llm.html_blocks import split_blocks
from shelfcast.llm.html_examples import (
    ALL_MARKERS,
    SyntheticPageGenerator,
    labels_from_markup,
)

_CHUNK_BYTES = 2 * 2**20


def train_labeller(
    pages_df: DataFrame,
    sample_size: int = 200,
    max_page_bytes: int = 100_000,
    n_synthetic: int = 2400,
    seed: int = 0,
) -> BlockLabeller:
    """Fit the block labeller on a bounded sample of ``pages_df``.

    A seeded hash selects at most ``sample_size`` pages of up to ``max_page_bytes`` each. The
    training set is the sampled pages whose markup identifies the article, plus ``n_synthetic``
    random-layout pages generated from their words. If no sampled page qualifies, only synthetic
    pages are used.
    """
    sample_hash = xxhash64(lit(seed), "html")
    # Downsample first so that every task does not send its own full top-N pages.
    prefilter = (
        pmod(sample_hash, lit(pages_df.count() // (4 * max(sample_size, 1)) + 1)) == 0
    )
    sample = pages_df.filter(
        (octet_length("html") <= max_page_bytes) & prefilter
    ).select("html")
    sample = sample.distinct().orderBy(sample_hash).limit(sample_size).collect()

    examples = [
        page
        for (html,) in sample
        if any(labels_from_markup(page := split_blocks(html)))
    ]
    words = [word for page in examples for block in page for word in block.text.split()]
    generator = SyntheticPageGenerator(words, seed)
    examples += [split_blocks(generator.page()) for _ in range(n_synthetic)]
    return fit_labeller(
        examples, list(map(labels_from_markup, examples)), ALL_MARKERS, seed=seed
    )


def extract_main_text(
    pages_df: DataFrame, labeller: BlockLabeller | None = None
) -> DataFrame:
    """Add a ``text`` column with the article from the full ``html``, excluding boilerplate.

    Menus, adverts, comments and similar blocks are dropped. The rest appear in document order, one
    per line, with entities decoded and whitespace collapsed. If no ``labeller`` is given, one is
    trained on ``pages_df``.

    Null or empty pages, and pages without article blocks, yield an empty string. Only ``html`` is
    read, and duplicate rows get the same text. A block with probability exactly 0.5 is excluded.
    """
    labeller = labeller or train_labeller(pages_df)

    @arrow_udf("string")
    def extract_text_udf(htmls: pa.Array) -> pa.Array:
        chunks = (
            htmls[rows].to_pylist() for rows in slice_by_bytes(htmls, _CHUNK_BYTES)
        )
        return pa.array(
            [text for chunk in chunks for text in extract_articles(chunk, labeller)],
            pa.string(),
        )

    return pages_df.withColumn("text", extract_text_udf(text_or_empty("html")))


def extract_articles(htmls: list[str], labeller: BlockLabeller) -> list[str]:
    """Return the main text of each page in a batch."""
    pages = [split_blocks(html) for html in htmls]
    labels = np.split(labeller.label(pages), np.cumsum([len(page) for page in pages]))
    return [
        "\n".join(block.text for block in compress(*labelled_page))
        for labelled_page in zip(pages, labels)
    ]
