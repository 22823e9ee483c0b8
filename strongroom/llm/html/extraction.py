"""Train the block classifier on labelled pages and use it to extract the main text of any page."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strongroom.llm.batches import Columns, map_batches
from strongroom.llm.corpus import bounded_sample, sanitize_text
from strongroom.llm.html.blocks import Page, read_page
from strongroom.llm.html.crf import ChainModel, fit_chain_model
from strongroom.llm.html.features import IN_ARTICLE, IN_CLUTTER, block_features
from strongroom.llm.html.layouts import labelled_layout

# Limits on the training data collected to the driver: sampled pages and blocks per page.
MAX_TRAINING_PAGES = 300
MAX_TRAINING_BLOCKS = 300
LAYOUT_PAGES = 1000


def _get_block_labels(page: Page) -> list[bool]:
    """Return explicit labels if present, else labels inferred from ``<article>``, else ``[]``."""
    if any(element.label for element in page.elements):
        return [block.element.label == "main" for block in page.blocks]
    inferred = [
        IN_ARTICLE in names and IN_CLUTTER not in names
        for names in block_features(page)
    ]
    return inferred if any(inferred) else []


def generate_layout_pages(
    spark: SparkSession, num_pages: int, first_seed: int = 0
) -> DataFrame:
    """Generate labelled synthetic pages (``page_id``, ``html``) in common layouts."""

    def render_pages(batch: pa.RecordBatch) -> Columns:
        return batch["id"], list(map(labelled_layout, batch["id"].to_pylist()))

    seeds = spark.range(first_seed, first_seed + num_pages)
    return map_batches(seeds, render_pages, "page_id long, html string")


def fit_extractor(
    pages: DataFrame,
    max_pages: int = MAX_TRAINING_PAGES,
    max_blocks: int = MAX_TRAINING_BLOCKS,
    layouts: int = LAYOUT_PAGES,
) -> ChainModel:
    """Train on the labelled pages in a sample of ``max_pages``, plus ``layouts`` synthetic pages.

    Labels come from manual ``data-block-label="main"`` and ``"other"`` attributes, or are inferred
    from the markup if the page has an ``<article>``. Pages with more than ``max_blocks`` blocks are
    excluded from training.
    """

    def label_blocks(batch: pa.RecordBatch) -> Columns:
        parsed = list(map(read_page, batch["html"].to_pylist()))
        return list(map(block_features, parsed)), list(map(_get_block_labels, parsed))

    id_rows = bounded_sample(pages.select("page_id"), "page_id", max_pages).collect()
    sample = pages.filter(
        F.col("page_id").isin([row.page_id for row in id_rows])
    ).groupBy("page_id")
    sample = sample.agg(F.min(sanitize_text("html")).alias("html"))
    sample = sample.union(generate_layout_pages(pages.sparkSession, layouts))
    schema = "features array<array<string>>, labels array<boolean>"
    labelled = map_batches(sample, label_blocks, schema)
    examples = sorted(
        labelled.filter(F.size("labels").between(1, max_blocks)).collect()
    )
    return fit_chain_model(
        [row.features for row in examples], [row.labels for row in examples]
    )


def extract_page_text(html: str, model: ChainModel) -> str:
    """Return the text of the blocks classified as main content, one block per line."""
    page = read_page(html)
    labels = model.viterbi(block_features(page))
    return "\n".join(
        block.text for block, is_main in zip(page.blocks, labels) if is_main
    )


def extract_main_text(pages: DataFrame, model: ChainModel) -> DataFrame:
    """Return ``page_id``, ``url`` and the article ``text``, including its title, per input row.

    The HTML is parsed in full, even if it is very long, deeply nested or malformed. Null, empty and
    boilerplate-only pages produce an empty string. No shuffle is required.
    """

    def extract_batch(batch: pa.RecordBatch) -> Columns:
        texts = [extract_page_text(html, model) for html in batch["html"].to_pylist()]
        return batch["page_id"], batch["url"], texts

    pages = pages.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        sanitize_text("html").alias("html"),
    )
    return map_batches(pages, extract_batch, "page_id long, url string, text string")
