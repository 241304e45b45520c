"""Secret scanning that links the parts of a credential, using only DataFrame operations.

Strong matches, such as `password = ...`, are conclusive on their own. Weak matches, such as a
random token, a user name or an address, are ambiguous. They are reported only when a secret and an
identifier or endpoint occur close together in the same scope.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    count_if,
    desc,
    explode,
    floor,
    greatest,
    inline,
    isnotnull,
    length,
    lit,
    min_by,
    regexp_extract_all,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from carehouse.llm.rows import text_or_empty
from carehouse.sources.folders import materialize

SECRET = "secret"
IDENTIFIER = "identifier"
ENDPOINT = "endpoint"


class CredentialPattern(NamedTuple):
    """A detection rule for one part of a credential.

    Selects the leftmost, non-overlapping matches of `pattern` that also contain a match of
    `required`. Both use Java regex syntax.
    """

    name: str
    role: str
    strong: bool
    pattern: str
    required: str = ""


_ASSIGNMENT_OPERATOR = r"""["']?\x20*+[:=]\x20*+["']?"""
_SECRET_ASSIGNMENT = rf"(?i)(?:password|passwd|secret|token|api_?key){_ASSIGNMENT_OPERATOR}[A-Za-z0-9+/_.=-]"

CREDENTIAL_PATTERNS = (
    CredentialPattern(
        "assign",
        SECRET,
        True,
        f"{_SECRET_ASSIGNMENT}+",
        required=f"^{_SECRET_ASSIGNMENT}{{6}}",
    ),
    CredentialPattern("access", IDENTIFIER, True, "AKIA[A-Z0-9]{16,}"),
    CredentialPattern("hex", SECRET, True, "[0-9a-f]{24,}"),
    CredentialPattern(
        "opaque",
        SECRET,
        False,
        "(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}+={0,2}",
        required="^(?=.*[a-z])(?=.*[A-Z])(?=.*[0-9])",
    ),
    CredentialPattern(
        "login",
        IDENTIFIER,
        False,
        rf"(?i)(?:user(?:_?name)?|login|account|client_?id){_ASSIGNMENT_OPERATOR}[A-Za-z0-9_.@-]{{3,}}",
    ),
    CredentialPattern(
        "endpoint",
        ENDPOINT,
        False,
        rf"""(?i)(?<![a-z0-9])(?:[a-z][a-z0-9]*+://|(?:host|server){_ASSIGNMENT_OPERATOR})[^\s"'<>,;]+""",
    ),
)

# A scope ends at a blank line or before a `[section]` header.
SCOPE_END = CredentialPattern("scope_end", "", False, r"\n(?=[\x20\t\r]*+\n|\[)")


def document_key(id_column: str = "doc_id", text_column: str = "text") -> Column:
    """Build a composite key of id and text hash, since ids may be null or duplicated."""
    text_hash = xxhash64(text_or_empty(text_column)).alias("text_hash")
    return struct(col(id_column).alias("doc_id"), text_hash).alias("document")


def find_credentials(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    patterns: Sequence[CredentialPattern] = CREDENTIAL_PATTERNS,
    max_distance: int = 200,
) -> DataFrame:
    """Return one row per reported match. Secret values are never returned or persisted.

    The columns are `doc_id`, `document` (see `document_key`), `kind`, `role`, `strong`, `start`,
    `end` (exclusive), `scope`, and `partner`: the kind, start and end of the nearest complementary
    match within `max_distance` code points in the same scope, with ties going to the earlier one.
    Strong matches are always reported; weak ones need a partner and must not be contained in
    another match.

    Null and empty texts have no matches. Null ids are preserved, and rows with the same id and
    text are deduplicated.
    """
    texts = docs.select(
        document_key(id_column, text_column), text_or_empty(text_column).alias("text")
    )
    matches = materialize(
        _assign_scopes(_locate_matches(texts, [*patterns, SCOPE_END]))
    )
    findings = _link_nearby_parts(matches, max_distance).filter(
        "strong OR partner IS NOT NULL"
    )
    return findings.select("document.doc_id", "*")


def _locate_matches(
    texts: DataFrame, patterns: Sequence[CredentialPattern]
) -> DataFrame:
    """Return each match with its offsets, computed as a running sum of match and gap lengths."""

    def build_match_structs(rule: CredentialPattern) -> Column:
        matches = col(f"matches_{rule.name}")
        gaps = F.slice(split("text", rule.pattern), 1, size(matches))
        match_structs = transform(
            gaps,
            lambda gap, index: struct(
                lit(rule.name).alias("kind"),
                lit(rule.role).alias("role"),
                lit(rule.strong).alias("strong"),
                index.alias("number"),
                length(gap).alias("gap"),
                length(matches[index]).alias("length"),
                matches[index].rlike(rule.required).alias("accepted"),
            ),
        )
        return when(size(matches) > 0, match_structs).otherwise(array())

    match_columns = {
        f"matches_{rule.name}": regexp_extract_all("text", lit(rule.pattern), 0)
        for rule in patterns
    }
    cumulative_window = Window.partitionBy("document", "kind").orderBy("number")
    return (
        texts.withColumns(match_columns)
        .select("document", inline(concat(*map(build_match_structs, patterns))))
        .distinct()
        .repartition("document")
        .withColumn("end", F.sum(col("gap") + col("length")).over(cumulative_window))
        .filter("accepted")
        .selectExpr(
            "document", "kind", "role", "strong", "`end` - length AS start", "`end`"
        )
    )


def _assign_scopes(matches: DataFrame) -> DataFrame:
    """Assign a scope number to each match and drop weak matches contained in another match."""
    sort_keys = ("start", desc("end"), desc("strong"), "kind")
    document_window = Window.partitionBy("document").orderBy(*sort_keys)
    preceding_window = document_window.rowsBetween(Window.unboundedPreceding, -1)
    is_scope_end = col("kind") == SCOPE_END.name
    return (
        matches.withColumn("scope", count_if(is_scope_end).over(preceding_window))
        .withColumn("covered", coalesce(F.max("end").over(preceding_window), lit(0)))
        .filter(~is_scope_end & (col("strong") | (col("end") > col("covered"))))
        .drop("covered")
    )


def _link_nearby_parts(matches: DataFrame, max_distance: int) -> DataFrame:
    """Add each match's nearest complementary match as `partner`, using a binned range join.

    Bins are `max_distance` code points wide, so each one holds only a few matches.
    """

    def explode_bins(*positions: Column) -> Column:
        bin_ids = [floor(position / max(max_distance, 1)) for position in positions]
        return explode(array_distinct(array(*bin_ids))).alias("cell")

    start = col("start")
    end = col("end")
    is_secret = col("role") == SECRET
    probes = matches.select(
        "*", explode_bins(start - max_distance, start, end, end + max_distance)
    )
    candidates = matches.select("*", explode_bins(start, end)).select(
        struct("document", "scope", "cell", is_secret.alias("secret")).alias("place"),
        struct("kind", "start", "end").alias("other"),
    )
    join_key = struct("document", "scope", "cell", (~is_secret).alias("secret"))
    distance = greatest(col("other.start") - end, start - col("other.end"))
    sort_key = when(isnotnull("other"), struct(distance, "other.start", "other.kind"))
    return (
        probes.join(
            candidates,
            (join_key == col("place")) & distance.between(0, max_distance),
            "left",
        )
        .groupBy(*matches.columns)
        .agg(min_by("other", sort_key).alias("partner"))
    )
