"""Extract the main text of web pages with a conditional random field (CRF) over leaf blocks."""

from collections.abc import Iterator
from difflib import SequenceMatcher
from itertools import compress

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from lapsewatch.llm.crf import Chain, ChainModel, fit_chain_model
from lapsewatch.llm.fitting import bounded_sample
from lapsewatch.llm.html_blocks import (
    N_GAPS,
    PLAIN_REGIONS,
    Block,
    extract_block_features,
    extract_leaf_blocks,
)
from lapsewatch.session import materialize

# Maximum blocks per training chain. Longer pages are split for training but always decoded whole.
CHAIN_BLOCKS = 48


def _is_marked_as_main(block: Block) -> bool:
    in_article = not block.element.tags.isdisjoint({"article", "main"})
    allowed_regions = (
        PLAIN_REGIONS | {"header"} if block.element.tag == "h1" else PLAIN_REGIONS
    )
    return (
        in_article
        and block.element.regions <= allowed_regions
        and block.link_share < 0.9
    )


def extract_marked_main_text(html: Column | str) -> Column:
    """Return the text in `<article>` or `<main>`, excluding boilerplate, for use as a weak label.

    The result is null for pages without this markup.
    """

    @arrow_udf("string")
    def extract_marked_text(pages: pa.Array) -> pa.Array:
        main_blocks = (
            filter(_is_marked_as_main, extract_leaf_blocks(page.as_py()))
            for page in pages
        )
        texts = [
            "\n".join(block.text for block in blocks) or None for blocks in main_blocks
        ]
        return pa.array(texts, pa.string())

    return extract_marked_text(make_valid_utf8(html))


def _build_training_chains(html: str, reference_text: str) -> Iterator[Chain]:
    """Yield a page's training chains, labelling blocks 1 if they align with `reference_text` lines."""
    blocks = extract_leaf_blocks(html)
    labels = [0] * len(blocks)
    alignment = SequenceMatcher(
        None, [block.text for block in blocks], reference_text.split("\n")
    )
    for start, _, size in alignment.get_matching_blocks():
        labels[start : start + size] = [1] * size
    page_chain = Chain(
        extract_block_features(blocks), [block.gap for block in blocks], labels
    )
    for start in range(0, len(blocks), CHAIN_BLOCKS):
        yield Chain(*(values[start : start + CHAIN_BLOCKS] for values in page_chain))


def fit_extractor(
    labelled_pages: DataFrame,
    max_pages: int = 1_500,
    steps: int = 300,
    html_column: str = "html",
    text_column: str = "main_text",
) -> ChainModel:
    """Train the extractor on pages labelled with their main text, given as one line per block.

    Training uses a hash-based sample of at most `max_pages` pages and `2 * max_pages` chains. Pages
    with a null in either column are ignored. If there are no training examples, the returned model
    keeps every block.
    """

    def featurize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for html, text in zip(*batch.columns):
                if chains := [
                    chain._asdict()
                    for chain in _build_training_chains(html.as_py(), text.as_py())
                ]:
                    yield pa.RecordBatch.from_pylist(chains)

    pages_df = labelled_pages.select(*map(make_valid_utf8, [html_column, text_column]))
    sample_df = bounded_sample(
        pages_df.toDF("html", "main_text").dropna(), "html", max_pages
    )
    chains_df = sample_df.repartition(
        pages_df.sparkSession.sparkContext.defaultParallelism
    ).mapInArrow(
        featurize_partition,
        "features array<array<string>>, edges array<long>, labels array<long>",
    )
    sampled_chains = bounded_sample(
        materialize(chains_df), "features", 2 * max_pages
    ).toArrow()
    if not len(sampled_chains):
        return ChainModel({"bias": 1.0}, [[[0.0, 0.0], [0.0, 0.0]]] * N_GAPS)
    return fit_chain_model(
        [Chain(**row) for row in sampled_chains.to_pylist()], N_GAPS, steps
    )


def main_text(html: str | None, model: ChainModel) -> str:
    """Return the blocks of one page that the model classifies as main text, one per line."""
    blocks = extract_leaf_blocks(html)
    labels = model.decode(
        extract_block_features(blocks), [block.gap for block in blocks]
    )
    return "\n".join(block.text for block in compress(blocks, labels))


def extract_main_text(
    pages: DataFrame,
    model: ChainModel,
    html_column: str = "html",
    output_column: str = "text",
) -> DataFrame:
    """Add the main text of each full page as `output_column`, without a shuffle.

    The text is empty if the page is null, empty or has no article. Malformed HTML is parsed on a
    best-effort basis, and blocks with tied label scores are dropped. Duplicate rows and other
    columns are preserved, but an existing `output_column` is overwritten. Empty input produces
    empty output.
    """

    @arrow_udf("string")
    def extract(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            (main_text(html.as_py(), model) for html in html_batch), pa.string()
        )

    return pages.withColumn(output_column, extract(make_valid_utf8(html_column)))
