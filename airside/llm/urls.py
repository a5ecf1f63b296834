"""Column expressions for parsing URLs and extracting canonical links and redirects."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airside.llm.text import lower_ascii

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"

# Match comments and scripts without capturing them, so that tags inside them are skipped.
_HEAD_TAG_PATTERN = (
    r"(?is)<!--.*?(?:-->|\z)|<script\b.*?(?:</script|\z)|(<(?:link|meta)\s[^<>]*+>)"
)


def _extract_url_part(url: Column | str, group_index: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PARTS_PATTERN, group_index)


def extract_host(url: Column | str) -> Column:
    """Return the ASCII-lowercased host, or an empty string if there is none.

    The host is the text between the first ``://`` and the next ``/``, ``?`` or ``#``.
    """
    return lower_ascii(_extract_url_part(url, 1))


def extract_path(url: Column | str) -> Column:
    """Return the URL path, excluding the query string and fragment."""
    return _extract_url_part(url, 2)


def normalize_url(url: Column | str) -> Column:
    """Lowercase the host and strip the scheme and fragment, which don't affect page identity."""
    return F.concat(
        F.lit("://"), extract_host(url), extract_path(url), _extract_url_part(url, 3)
    )


def resolve_link(base_url: Column, link: Column) -> Column:
    """Resolve a relative or absolute link against ``base_url``."""
    site_root = F.concat(F.lit("://"), extract_host(base_url))
    base_dir = F.regexp_extract(extract_path(base_url), r"(?s)^(.*)/", 1)
    absolute_url = (
        F.when(link.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), link)
        .when(link.startswith("//"), F.concat(F.lit(":"), link))
        .when(link.startswith("/"), F.concat(site_root, link))
        .when(link.startswith("?"), F.concat(site_root, extract_path(base_url), link))
        .when(link.startswith("#"), base_url)
        .otherwise(F.concat(site_root, base_dir, F.lit("/"), link))
    )
    return F.transform(F.array(absolute_url), _remove_dot_segments)[0]


def extract_aliases(pages_df: DataFrame) -> DataFrame:
    """Return the ``url`` and ``target`` of each canonical link and meta refresh in ``html``."""
    tags = F.array_remove(F.regexp_extract_all("html", F.lit(_HEAD_TAG_PATTERN), 1), "")
    refresh_url = F.regexp_extract(
        _extract_attribute("content"), r"""(?i)url\s*=\s*['"]?([^'"]*)""", 1
    )
    link = F.when(
        _extract_attribute("rel").rlike(r"(?i)(^|\s)canonical(\s|$)"),
        _extract_attribute("href"),
    ).when(F.lower(_extract_attribute("http-equiv")) == "refresh", refresh_url)
    links_df = pages_df.select("url", F.explode(tags).alias("tag")).select(
        "url", F.replace(F.trim(link), F.lit("&amp;"), F.lit("&")).alias("link")
    )
    target = resolve_link(F.col("url"), F.col("link")).alias("target")
    return links_df.filter(F.col("link") != "").select("url", target)


def _extract_attribute(name: str) -> Column:
    """Extract a single-quoted, double-quoted or unquoted attribute from the ``tag`` column."""
    value = F.regexp_extract(
        "tag", rf"""(?i)\s{name}\s*=\s*("[^"]*|'[^']*|[^\s>]*)""", 1
    )
    return F.regexp_replace(value, r"""^['"]""", "")


def _remove_dot_segments(url: Column) -> Column:
    def apply_segment(path: Column, segment: Column) -> Column:
        parent = F.regexp_replace(path, r"/[^/]*\z", "")
        child = F.concat(path, F.lit("/"), segment)
        return (
            F.when(segment == "..", parent).when(segment == ".", path).otherwise(child)
        )

    terminated_path = F.regexp_replace(extract_path(url), r"/\.\.?\z", "$0/")
    segments = F.regexp_extract_all(terminated_path, F.lit("/([^/]*)"), 1)
    path = F.aggregate(segments, F.lit(""), apply_segment)
    return F.concat(F.lit("://"), extract_host(url), path, _extract_url_part(url, 3))
