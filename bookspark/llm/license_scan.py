"""License detection using prioritized regex rules, evaluated in the JVM.

Text is tokenized into lowercase words, so line breaks, comment markers and punctuation are ignored.
A keyword prefilter skips rules whose keyword is not among those words. Overlaps are resolved in two
steps: matches contained in another match are dropped, so "CC BY-NC" is not also reported as
"CC BY"; then any remaining match that overlaps one from a higher-priority rule is dropped.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bookspark.llm.corpus import lower_ascii, stage_with_row_ids, select_texts
from bookspark.llm.license_rules import MAX_RULE_WORDS, PHRASE_RULES, RULES
from bookspark.llm.matches import match_spans, match_steps

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def find_licenses(documents_df: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``detections`` and ``mentions`` for each input row.

    Both arrays hold ``(start, end, label, confidence)`` in text order, with zero-based,
    end-exclusive word offsets. ``detections`` holds the matches left after overlap resolution; for
    identical spans, the higher-priority rule wins. ``mentions`` holds every match of
    ``PHRASE_RULES``, even if a more specific rule covers it.

    Null and empty texts yield zero words and empty arrays. Long texts are not truncated. Duplicate
    rows and rows with null IDs are scanned independently. Extra columns are ignored, and empty
    input yields an empty DataFrame.
    """
    scanned_df = stage_with_row_ids(_apply_rules(select_texts(documents_df)), "row")
    finding = F.struct("start", "end", _rule_field("label"), _rule_field("confidence"))
    is_phrase = F.col("rule").isin([RULES.index(rule) for rule in PHRASE_RULES])
    findings_df = (
        _resolve_overlaps(match_spans(scanned_df))
        .groupBy("row")
        .agg(
            F.sort_array(F.collect_list(F.when(F.col("stands"), finding))).alias(
                "detections"
            ),
            F.sort_array(F.collect_list(F.when(is_phrase, finding))).alias("mentions"),
        )
    )
    return scanned_df.join(findings_df, "row", "left").select(
        "doc_id",
        "n_words",
        *(
            F.coalesce(name, F.array()).alias(name)
            for name in ("detections", "mentions")
        ),
    )


def _apply_rules(texts_df: DataFrame) -> DataFrame:
    """Apply the rules that pass the keyword prefilter.

    Every word is followed by a space, so counting spaces gives gap and match lengths in words.
    """
    unique_keywords = sorted({rule.keyword for rule in RULES})
    rule_keywords = F.lit([rule.keyword for rule in RULES])
    rule_patterns = F.lit([f"(?<![^ ])(?:{rule.pattern}) " for rule in RULES])

    def count_spaces(text: Column) -> Column:
        return F.length(text) - F.length(F.replace(text, F.lit(" ")))

    def match_rule(rule_index: Column) -> Column:
        return match_steps(
            F.col("line"), F.get(rule_patterns, rule_index), rule_index, count_spaces
        )

    has_keyword = F.size("keywords") > 0
    candidate_rules = F.filter(
        F.sequence(F.lit(0), F.lit(len(RULES) - 1)),
        lambda rule_index: F.array_contains(
            "keywords", F.get(rule_keywords, rule_index)
        ),
    )
    words = F.regexp_extract_all(lower_ascii("text"), F.lit(_WORD_PATTERN), 0)
    return (
        texts_df.select("doc_id", words.alias("words"))
        .withColumn(
            "keywords",
            F.array_distinct(F.filter("words", lambda w: w.isin(unique_keywords))),
        )
        .withColumn("line", F.when(has_keyword, F.concat_ws(" ", "words", F.lit(""))))
        .select(
            "doc_id",
            F.size("words").cast("long").alias("n_words"),
            F.when(
                has_keyword, F.flatten(F.transform(candidate_rules, match_rule))
            ).alias("steps"),
        )
    )


def _resolve_overlaps(spans_df: DataFrame) -> DataFrame:
    """Add a boolean ``stands`` column that flags the spans to keep.

    A span is kept if it is outermost (not contained in another span) and does not overlap an
    outermost span from a higher-priority rule.
    """
    row_window = Window.partitionBy("row")
    preceding_window = row_window.orderBy("start", F.desc("end"), "rule").rowsBetween(
        Window.unboundedPreceding, -1
    )
    neighbor_window = row_window.orderBy("start").rangeBetween(
        -MAX_RULE_WORDS, MAX_RULE_WORDS
    )
    is_outermost = F.coalesce(
        F.max("end").over(preceding_window) < F.col("end"), F.lit(True)
    )
    outermost_spans = F.collect_list(
        F.when(F.col("outermost"), F.struct("rule", "start", "end"))
    )

    def is_higher_priority_overlap(other: Column) -> Column:
        overlaps = (other.start < F.col("end")) & (other.end > F.col("start"))
        return overlaps & (other.rule < F.col("rule"))

    return (
        spans_df.withColumn("outermost", is_outermost)
        .withColumn("rivals", outermost_spans.over(neighbor_window))
        .withColumn(
            "stands",
            F.col("outermost") & ~F.exists("rivals", is_higher_priority_overlap),
        )
    )


def _rule_field(name: str) -> Column:
    return F.get(F.lit([getattr(rule, name) for rule in RULES]), "rule").alias(name)
