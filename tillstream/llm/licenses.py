"""Detect licences by sentence matching, using only Spark SQL expressions and no shuffle.

Each text is split into sentences, which are normalised and replaced by the ids of the known
licence sentences they contain. Ordered rules are then matched against the id sequence (German,
Manabe and Inoue, "A sentence-matching method for automatic license identification", 2010). As a
result, merely mentioning a licence is not a match, and a licence with an added clause is not
misclassified as the original.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.llm.corpus import bind_once, restore_columns, text_or_empty
from tillstream.llm.license_rules import (
    GRANT_PATTERN,
    GRANT_TITLE_PATTERNS,
    KEYWORDS,
    PREAMBLE,
    RULES,
    SENTENCE_PATTERNS,
)

# Licence texts are hard-wrapped, so a single newline does not end a sentence. Nor do "v." or "ver.".
_SENTENCE_END_PATTERN = r"[.!?](?<!\bv\.)(?<!\bver\.)\s|\n[^\p{L}\p{N}\n]*\n"
_KNOWN_SENTENCE_PATTERN = rf"\b(?:{GRANT_PATTERN}(?:{'|'.join(GRANT_TITLE_PATTERNS.values())})|{'|'.join(SENTENCE_PATTERNS.values())})\b"
_PATTERNS = {
    sentence_id: GRANT_PATTERN + title
    for sentence_id, title in GRANT_TITLE_PATTERNS.items()
} | SENTENCE_PATTERNS


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Add the array columns `licenses`, `license_sentences` and `unmatched_sentences`.

    `licenses` contains the sorted, distinct SPDX identifiers detected anywhere in the text.
    `license_sentences` lists the recognised sentence ids in text order, and `unmatched_sentences`
    lists those that no rule matched, which may need manual review.

    A null or empty text produces three empty arrays. Rows are scanned independently, including
    duplicates. Other columns may be null and are preserved unless an output column has the same
    name. Empty input produces empty output.
    """
    # A generator is evaluated once per row, regardless of how many columns reference its value.
    id_sequence = F.explode_outer(
        F.array(bind_once(F.lower(text_or_empty()), _sentence_ids))
    )
    df = docs.select(F.struct("*").alias("row"), id_sequence.alias("sequence"))
    df = df.withColumn(
        "ruled", F.explode_outer(F.array(_apply_rules(F.col("sequence"))))
    )
    return restore_columns(
        df,
        licenses=F.sort_array(
            F.array_distinct(F.regexp_extract_all("ruled", F.lit("<(.*?)>")))
        ),
        license_sentences=_extract_known_ids("sequence"),
        unmatched_sentences=F.array_remove(_extract_known_ids("ruled"), "copyright"),
    )


def _sentence_ids(lowered: Column) -> Column:
    """Encode a text as bracketed sentence ids, collapsing consecutive `[other]` entries."""
    sentences = F.transform(F.split(lowered, _SENTENCE_END_PATTERN), _normalise)
    # Drop fragments left over from list numbering and comment delimiters.
    valid_sentences = F.filter(sentences, lambda sentence: sentence.rlike(r"\p{L}{2}"))
    sentence_ids = F.array_join(
        F.transform(valid_sentences, _match_known_sentences), ""
    )
    id_sequence = F.regexp_replace(sentence_ids, r"\[other\](?=\[other\])", "")
    return F.when(reduce(or_, map(lowered.contains, KEYWORDS)), id_sequence).otherwise(
        ""
    )


def _normalise(sentence: Column) -> Column:
    cleaned = F.regexp_replace(sentence, r"[^\p{L}\p{N}]+", " ")
    return F.replace(F.trim(cleaned), F.lit("licenc"), F.lit("licens"))


def _match_known_sentences(sentence: Column) -> Column:
    """Return the bracketed ids of all known patterns in a sentence, or `[other]` if none match.

    Notices often omit full stops, so one sentence may contain several matches.
    """

    def to_sentence_id(matched_text: Column) -> Column:
        case_expr = F
        for sentence_id, pattern in _PATTERNS.items():
            case_expr = case_expr.when(
                matched_text.rlike(f"^(?:{pattern})$"), f"[{sentence_id}]"
            )
        return case_expr

    matched_ids = F.transform(
        F.regexp_extract_all(sentence, F.lit(_KNOWN_SENTENCE_PATTERN), 0),
        to_sentence_id,
    )
    return F.regexp_replace(F.array_join(matched_ids, ""), "^$", "[other]")


def _apply_rules(id_sequence: Column) -> Column:
    """Apply the rules in order, replacing each match with its SPDX id in angle brackets."""

    def to_pattern(sentence: str) -> str:
        return rf"(?:\Q[{sentence.rstrip('?')}]\E)" + "?" * sentence.endswith("?")

    rewritten = id_sequence
    for spdx_id, sentence_ids in RULES:
        rewritten = F.regexp_replace(
            rewritten, "".join(map(to_pattern, PREAMBLE + sentence_ids)), f"<{spdx_id}>"
        )
    return F.when(id_sequence != "", rewritten).otherwise("")


def _extract_known_ids(column_name: str) -> Column:
    return F.array_remove(
        F.regexp_extract_all(column_name, F.lit(r"\[(.*?)\]")), "other"
    )
