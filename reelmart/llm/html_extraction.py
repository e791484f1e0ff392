"""Main text extraction from web pages with a recurrent block labeller (Leonhardt, Anand and Khosla,
"Boilerplate Removal using a Neural Sequence Labeling Model", 2020).

Each page is parsed into a sequence of leaf blocks, vectorised by tag path and hashed words. A
bidirectional LSTM labels each block using the whole page as context. The model is trained on a
bounded sample and broadcast to the executors, so inference needs no shuffle.
"""

import re
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.llm.frames import read_table, whole_text
from reelmart.llm.html_blocks import vectorise_blocks, read_page
from reelmart.llm.html_layouts import LayoutGenerator
from reelmart.llm.lstm import SequenceLabeller
from reelmart.llm.tasks import Columns, with_computed_columns

_SLICE_BYTES = 1 << 19
_PAGES_PER_BATCH = 100
_SENTENCE = re.compile(r"\S.{0,200}?(?:[.!?](?= )|$)")


def fit_block_labeller(
    pages: DataFrame,
    html_column: str = "html",
    max_pages: int = 400,
    max_page_bytes: int = 100_000,
    layouts: int = 4000,
    steps: int = 800,
    seed: int = 0,
) -> SequenceLabeller:
    """Train a block labeller on a hash-based sample of `pages`.

    `max_pages` and `max_page_bytes` bound the data collected to the driver. Sampled pages with
    unambiguous landmarks are used directly as training examples. Sentences from all sampled pages
    are used to generate `layouts` additional synthetic pages. If the sample is empty, training
    uses synthetic pages only.
    """
    candidates = (
        pages.select(whole_text(html_column).alias("html"))
        .where(F.octet_length("html").between(1, max_page_bytes))
        .withColumn("draw", F.xxhash64(F.lit(seed), "html"))
    )
    max_hash = (
        candidates.select("draw")
        .orderBy("draw")
        .limit(max_pages)
        .agg(F.max("draw"))
        .first()[0]
    )
    sample = candidates.where(F.col("draw") <= F.lit(max_hash)).distinct().collect()
    parsed_pages = [read_page(row.html) for row in sorted(sample)]

    prose = (text for page in parsed_pages for text in page.texts if " " in text)
    generator = LayoutGenerator(
        [sentence for text in prose for sentence in _SENTENCE.findall(text)], seed
    )
    labelled_pages = [
        (page, labels) for page in parsed_pages if (labels := page.marked_as_main())
    ]
    labelled_pages += [generator.example() for _ in range(layouts)]

    examples = []
    for start in range(0, len(labelled_pages), _PAGES_PER_BATCH):
        batch_pages, labels = zip(*labelled_pages[start : start + _PAGES_PER_BATCH])
        vectors, bounds = vectorise_blocks(batch_pages)
        examples += zip(np.split(vectors, bounds[1:-1]), map(np.float32, labels))
    labeller = SequenceLabeller.untrained(vectors.shape[1], seed=seed)
    labeller.fit(examples, steps, seed=seed)
    return labeller


def extract_main_text(
    pages: DataFrame, labeller: SequenceLabeller, html_column: str = "html"
) -> DataFrame:
    """Add a `text` column with the blocks labelled as main text, one per line in page order.

    Character references are decoded and whitespace within a block is collapsed. Null pages and
    pages without main text yield an empty string. Malformed markup is parsed on a best-effort
    basis. Pages are labelled independently, so duplicate rows are preserved. An existing `text`
    column is replaced.
    """
    broadcast_labeller = pages.sparkSession.sparkContext.broadcast(labeller)

    def extract_batch(html_batch: pa.Array) -> Columns:
        parsed_pages = list(map(read_page, html_batch.to_pylist()))
        vectors, bounds = vectorise_blocks(parsed_pages)
        is_main = np.split(
            broadcast_labeller.value.logits(vectors, bounds) > 0, bounds[1:-1]
        )
        return [
            [
                "\n".join(compress(page.texts, mask))
                for page, mask in zip(parsed_pages, is_main)
            ]
        ]

    return with_computed_columns(
        pages, extract_batch, [whole_text(html_column)], "text string", _SLICE_BYTES
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text, without menus, adverts, comments and other boilerplate."""
    pages = read_table(spark, data_dir, "pages")
    return extract_main_text(pages, fit_block_labeller(pages)).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )
