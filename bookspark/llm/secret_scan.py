"""Detect credentials in text, including multi-part credentials identified by proximity.

Strong patterns are reported wherever they match. A username, host, short password or random-looking
string is harmless on its own, so these weak candidates are reported only if an interval join finds
a complementary match nearby in the same scope. A scope ends at a blank line, an ``[ini section]``
header or a ``---`` separator. Everything runs in the JVM, and only offsets, never the secret
values, are stored or shuffled.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bookspark.llm.corpus import stage_with_row_ids, select_texts
from bookspark.llm.matches import match_spans, match_steps

MAX_LINK_DISTANCE = 256


@dataclass(frozen=True)
class SecretKind:
    """A detection rule for one kind of credential part. Matches must also match ``check``."""

    name: str
    pattern: str
    check: str = ""
    strong: bool = False


_ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""
_VALUE_CHAR_PATTERN = "[A-Za-z0-9+/_.=-]"
_SECRET_NAME_PATTERN = "password|passwd|secret|token|api_?key"
_TOKEN_CHAR_PATTERN = "[A-Za-z0-9+/_-]"

SECRET_KINDS = (
    SecretKind(
        "assign",
        f"(?i)({_SECRET_NAME_PATTERN}){_ASSIGNMENT_PATTERN}({_VALUE_CHAR_PATTERN}+)",
        check=f"(?i)^(?:{_SECRET_NAME_PATTERN}){_ASSIGNMENT_PATTERN}{_VALUE_CHAR_PATTERN}{{8}}",
        strong=True,
    ),
    SecretKind("access", "AKIA[A-Z0-9]{12,}", strong=True),
    SecretKind("hex", "[0-9a-f]{32,}", strong=True),
    SecretKind(
        "password",
        f"(?i)(?<![a-z])(?:(?:{_SECRET_NAME_PATTERN}){_ASSIGNMENT_PATTERN}{_VALUE_CHAR_PATTERN}{{3,7}}(?!{_VALUE_CHAR_PATTERN})"
        rf"""|(?:pwd|pass|passphrase|pin){_ASSIGNMENT_PATTERN}[^\s"',;]{{3}})[^\s"',;]*""",
    ),
    SecretKind(
        "opaque",
        f"(?<!{_TOKEN_CHAR_PATTERN}){_TOKEN_CHAR_PATTERN}{{24,}}={{0,2}}",
        check="^(?=.*[a-z])(?=.*[A-Z])(?=.*[0-9])",
    ),
    SecretKind(
        "login",
        "(?i)(?<![a-z])(?:user(?:_?name|_?id)?|uid|login|account(?:_?name|_?sid|_?id)?"
        f"|(?:client|app|key|tenant)_?id){_ASSIGNMENT_PATTERN}[a-z0-9@._-]{{2,}}",
    ),
    SecretKind(
        "endpoint",
        "(?i)(?<![a-z])(?:(?:https?|s?ftp|ssh|smtps?|ldaps?|amqps?|rediss?|mysql|postgres(?:ql)?"
        r"""|mongodb(?:\+srv)?|sqlserver)://[^\s"'<>/?#,;]+"""
        f"|(?:host(?:name)?|server|endpoint){_ASSIGNMENT_PATTERN}[a-z0-9.-]++(?!://)(?::[0-9]+)?)",
    ),
)
STRONG_KINDS = [kind.name for kind in SECRET_KINDS if kind.strong]

# Kinds that can be linked to form a credential. The relation is symmetric.
COMPLEMENTARY_KINDS = {
    "access": ("assign", "hex", "password", "opaque", "endpoint"),
    "login": ("assign", "hex", "password", "opaque"),
    "endpoint": ("assign", "hex", "password"),
}

_SCOPE_BREAK_PATTERN = r"\n(?=[ \t\r]*+\n|\[[^\]\n]{1,80}\][ \t\r]*\n|---)"
_SCOPE_BREAK_RULE_INDEX = len(SECRET_KINDS)


def find_secrets(
    documents_df: DataFrame, max_distance: int = MAX_LINK_DISTANCE
) -> DataFrame:
    """Return ``doc_id`` and ``secrets``, an array of ``(kind, start, end, linked)``, for each row.

    Spans cover the full match and use zero-based, end-exclusive code point offsets. They are sorted
    by start, with ties broken by ``SECRET_KINDS`` order. ``linked`` is true if a non-overlapping
    complementary match lies within ``max_distance`` code points in the same scope.

    Null and empty texts yield an empty array. Long texts are not truncated. Duplicate rows and
    rows with null IDs are scanned independently. Extra columns are ignored, and empty input yields
    an empty DataFrame.
    """
    scanned_df = stage_with_row_ids(
        select_texts(documents_df).select("doc_id", _steps(F.col("text"))), "row"
    )
    candidates_df = _assign_scopes(match_spans(scanned_df))
    reported_df = candidates_df.join(
        _find_linked_parts(candidates_df, max_distance),
        ["row", "rule", "start"],
        "left",
    ).filter(F.col("kind").isin(STRONG_KINDS) | F.col("linked"))
    span = F.struct("kind", "start", "end", F.isnotnull("linked").alias("linked"))
    sorted_spans = F.sort_array(
        F.collect_list(F.struct("start", "rule", span.alias("span")))
    )
    secrets_df = reported_df.groupBy("row").agg(sorted_spans.span.alias("secrets"))
    return scanned_df.join(secrets_df, "row", "left").select(
        "doc_id", F.coalesce("secrets", F.array()).alias("secrets")
    )


def _steps(text: Column) -> Column:
    def match_kind(rule_index: int, kind: SecretKind) -> Column:
        pattern = F.lit(kind.pattern)
        return match_steps(
            text,
            pattern,
            F.lit(rule_index),
            accept=lambda match: match.rlike(kind.check),
        )

    steps_per_kind = [
        match_kind(rule_index, kind) for rule_index, kind in enumerate(SECRET_KINDS)
    ]
    scope_breaks = match_steps(
        text, F.lit(_SCOPE_BREAK_PATTERN), F.lit(_SCOPE_BREAK_RULE_INDEX)
    )

    def append_scope_breaks(steps: Column) -> Column:
        """Append scope breaks only if the text has a candidate, so most texts skip that scan."""
        has_candidate = F.exists(steps, lambda step: step.accepted)
        return F.when(has_candidate, F.concat(steps, scope_breaks))

    return F.transform(F.array(F.concat(*steps_per_kind)), append_scope_breaks)[
        0
    ].alias("steps")


def _assign_scopes(spans_df: DataFrame) -> DataFrame:
    """Return the candidates with ``kind`` and ``scope``, the number of preceding scope breaks."""
    is_break = F.col("rule") == _SCOPE_BREAK_RULE_INDEX
    cumulative_window = Window.partitionBy("row").orderBy("start")
    return (
        spans_df.withColumn("scope", F.count_if(is_break).over(cumulative_window))
        .filter(~is_break)
        .withColumn("kind", F.get(F.lit([kind.name for kind in SECRET_KINDS]), "rule"))
    )


def _find_linked_parts(candidates_df: DataFrame, max_distance: int) -> DataFrame:
    """Return the candidates that have a complementary match within ``max_distance``.

    Uses a binned interval join: each candidate is keyed by the bin it ends in and joined to the
    candidates that start in that bin or the next. Candidates of the same kind never overlap, so the
    number per bin is bounded.
    """
    join_keys = ["row", "scope", "bin"]
    candidate = F.struct("rule", "kind", "start", "end")
    start_bin, end_bin = (
        F.floor(F.col(name) / (max_distance + 1)) for name in ("start", "end")
    )
    earlier_df = candidates_df.withColumn("bin", end_bin).select(
        *join_keys, candidate.alias("earlier")
    )
    later_df = candidates_df.withColumn(
        "bin", F.explode(F.array(start_bin - 1, start_bin))
    ).select(*join_keys, candidate.alias("later"))
    kind_pairs = [
        (kind, other)
        for kind, others in COMPLEMENTARY_KINDS.items()
        for other in others
    ]
    is_complementary = F.concat_ws(" ", "earlier.kind", "later.kind").isin(
        [
            " ".join(ordered_pair)
            for pair in kind_pairs
            for ordered_pair in (pair, pair[::-1])
        ]
    )
    return (
        earlier_df.join(later_df, join_keys)
        .filter(
            is_complementary
            & (F.col("later.start") - F.col("earlier.end")).between(0, max_distance)
        )
        .select("row", F.inline(F.array("earlier", "later")))
        .select("row", "rule", "start", F.lit(True).alias("linked"))
        .distinct()
    )
