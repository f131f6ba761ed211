"""List pagination and text chunking."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    collect_list,
    expr,
    least,
    length,
    lit,
    named_struct,
    sort_array,
)

from tallyhall.operators.joins import skew_safe_join
from tallyhall.operators.ordered import look_back, with_row_number

PAGE_SIZE = 10


def paginate(
    entries: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Add each entry's `page` number within its list and its position on that page (`slot`), both 1-based."""
    return with_row_number(entries, by, order, "_position").selectExpr(
        *entries.columns,
        f"(_position - 1) DIV {page_size} + 1 AS page",
        f"CAST((_position - 1) % {page_size} + 1 AS INT) AS slot",
    )


def count_pages(
    entries: DataFrame, by: Sequence[str], page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return the number of `pages` in each list."""
    return entries.groupBy(*by).agg(
        expr(f"(count(*) + {page_size - 1}) DIV {page_size} AS pages")
    )


def clamp_page_numbers(
    requests: DataFrame,
    entries: DataFrame,
    by: Sequence[str],
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Add the page count `pages` to each request and cap its `page` at that value; both are 0 for an empty list."""
    page_count = expr("coalesce(pages, 0)")
    joined_df = skew_safe_join(requests, count_pages(entries, by, page_size), by)
    return joined_df.withColumns(
        {"page": least("page", page_count), "pages": page_count}
    )


def concat_ordered(
    order: Column | str, text: Column | str, separator: str = ""
) -> Column:
    """Return an aggregate that concatenates a group's `text` by ascending `order`. Group size must be bounded."""
    fragments = collect_list(named_struct(lit("place"), order, lit("text"), text))
    return array_join(sort_array(fragments).getField("text"), separator)


def split_text_into_chunks(
    fragments: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    chunk_size: int,
) -> DataFrame:
    """Split each group's concatenated `text` every `chunk_size` code points, returning a 1-based `chunk_no` and `body`.

    The full text is never built: each fragment is assigned by its offset directly to the chunks it overlaps.
    """
    with_offsets = look_back(
        fragments.filter("text != ''"), by, order, sums={"start": length("text")}
    )
    exploded_df = with_offsets.selectExpr(
        "*",
        f"explode(sequence(start DIV {chunk_size}, (start + length(text) - 1) DIV {chunk_size})) AS chunk",
    )
    skip_chars = f"greatest(chunk * {chunk_size} - start, 0)"
    overlap = expr(
        f"substring(text, {skip_chars} + 1, (chunk + 1) * {chunk_size} - start - {skip_chars})"
    )
    return exploded_df.groupBy(*by, expr("CAST(chunk + 1 AS INT) AS chunk_no")).agg(
        concat_ordered("start", overlap).alias("body")
    )
