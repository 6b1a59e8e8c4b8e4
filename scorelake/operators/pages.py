"""Parse stored pages with an HTML reader (the first step of every extractor) and compute page file metadata."""

from pyspark.sql import DataFrame

from scorelake.functions.expressions import quoted
from scorelake.functions.html_readers import PageReader
from scorelake.runtime import limit_arrow_batch_size, spread


def parse_pages(
    pages: DataFrame, reader: PageReader, expression: str, keep_html: bool = False
) -> DataFrame:
    """Replace the ``html`` column with a SQL ``expression`` over ``page``, the output of ``reader``.

    The other columns are passed through and should identify the page. Filter pages before calling this, because
    predicates are not pushed down past the reader.
    """
    limit_arrow_batch_size(pages.sparkSession)
    passthrough_cols = [name for name in pages.columns if name != "html"]
    parsed = spread(pages, *(passthrough_cols or ["html"])).withColumn(
        "page", reader("html")
    )
    return parsed.selectExpr(
        *map(quoted, pages.columns if keep_html else passthrough_cols), expression
    )


def describe_page_files(page_files: DataFrame, fetches: DataFrame) -> DataFrame:
    """Return the source URL, size and checksum of each page file. Files are named by ``fetch_id``."""
    metadata = page_files.selectExpr(
        "try_cast(name AS bigint) AS fetch_id",
        "n_bytes",
        "bigint(length(html)) AS n_chars",
        "sha2(html, 256) AS sha256",
    )
    with_url = metadata.join(fetches.select("fetch_id", "url"), "fetch_id", "left")
    return with_url.select("fetch_id", "url", "n_bytes", "n_chars", "sha256")
