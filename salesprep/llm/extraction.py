"""Extract the main text of web pages using per-host voting on the content path.

On a single page, a long sidebar or discussion can outscore a short article. Pages from the same
host share a template, so each page votes for the path of its highest-scoring container. Spark
aggregates the votes per host, and a second pass extracts the text using the top-voted paths.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    greatest,
    isnotnull,
    lit,
    lower,
    nullif,
    regexp_extract,
    sort_array,
    struct,
)

from salesprep.llm.columns import unique_column_name
from salesprep.llm.html_layout import parse_layout
from salesprep.llm.per_text import annotate
from salesprep.operators.joins import Lookup
from salesprep.sources.scratch import materialize

_HOST_PATTERN = r"^\s*(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//(?:[^/?#]*@)?([^/?#:\s]*)"


def extract_main_text(
    pages: DataFrame,
    *,
    url_column: str = "url",
    html_column: str = "html",
    min_votes: int = 2,
    min_share: float = 0.2,
) -> DataFrame:
    """Add the article ``text``, one line per block, and the ``content_path`` it was found at.

    Each page uses the top-voted path it contains among its host's :func:`select_content_paths`,
    concatenating all containers with that path in document order. If no path matches, or the URL
    is null or has no host, it falls back to its highest-scoring container and any others with the
    same path that are marked as content.

    Null or empty HTML yields empty text, and pages are never truncated. Duplicate rows are kept
    and each counts as a vote. The new columns overwrite any of the same name, other columns pass
    through, and empty input yields an empty result.
    """
    host = unique_column_name(pages, "host")
    paths = unique_column_name(pages, "paths")
    top_paths = select_content_paths(
        pages.select(col(url_column).alias("url"), col(html_column).alias("html")),
        min_votes,
        min_share,
    )
    joined = Lookup.measure(top_paths.toDF(host, paths)).join(
        pages, {host: extract_host(url_column)}
    )
    schema = "text string, content_path string"
    return annotate(joined, None, _extract, schema, html_column, col(paths)).drop(paths)


def select_content_paths(
    pages: DataFrame, min_votes: int, min_share: float
) -> DataFrame:
    """Return the ``paths`` that meet the vote thresholds for each ``host``.

    Paths are sorted by descending vote count, then by name. A host may have several templates, but
    at most ``1 / min_share`` paths can qualify.
    """
    with_host = pages.select(extract_host("url").alias("host"), "html").filter(
        isnotnull("host")
    )
    page_paths = annotate(
        with_host, None, _find_best_content_paths, "path string", "html"
    )
    votes = materialize(
        page_paths.groupBy("host", "path").agg(count("path").alias("votes"))
    )
    host_totals = votes.groupBy("host").agg(F.sum("votes").alias("turnout"))
    vote_threshold = greatest(col("turnout") * min_share, lit(max(min_votes, 1)))
    ranked = sort_array(collect_list(struct(-col("votes"), "path")))
    return (
        votes.join(host_totals, "host")
        .filter(col("votes") >= vote_threshold)
        .groupBy("host")
        .agg(ranked["path"].alias("paths"))
    )


def extract_host(url: Column | str) -> Column:
    """Return the lowercase host of a URL, or null if it has none."""
    return nullif(lower(regexp_extract(url, _HOST_PATTERN, 1)), lit(""))


def _find_best_content_paths(_: None, pages: pa.Array) -> list[list]:
    best_containers = (parse_layout(html).best() for html in pages.to_pylist())
    return [
        [container.path if container.score else None for container in best_containers]
    ]


def _extract(_: None, pages: pa.Array, winners: pa.Array) -> list[list]:
    texts, content_paths = [], []
    for html, paths in zip(pages.to_pylist(), winners.to_pylist()):
        layout = parse_layout(html)
        containers = layout.parts(paths or ())
        texts.append(layout.text_in(*containers))
        content_paths.append(containers[0].path)
    return [texts, content_paths]
