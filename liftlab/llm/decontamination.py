"""Detect and remove benchmark contamination in training text using only Spark SQL.

Each benchmark item is split into word n-grams (13 words by default); a shorter item forms a single n-gram. The n-gram
hashes are broadcast as a set and used to prefilter the corpus's word windows during the scan. The few remaining
candidates are then verified by exact comparison, so finding matches never shuffles the corpus itself.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from liftlab.functions.expressions import (
    columns_without_inlining,
    exprs,
    literal,
    create_single_row_df,
    aliased_columns,
)
from liftlab.llm.documents import (
    DOC_KEY,
    TEXT_OR_EMPTY,
    ascii_lower,
    select_keyed_docs,
    drop_by_key,
)
from liftlab.llm.spans import (
    TOTAL_SPAN_LENGTH,
    SPANS_OR_EMPTY,
    merge_spans,
    rewrite_documents,
)
from liftlab.operators.skew import join_lookup, prefilter_by_keys
from liftlab.scratch import checkpoint

# Every non-alphanumeric ASCII character is a word separator.
_SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
_WORD = f"[^{_SEPARATORS}]+"


@dataclass(frozen=True)
class ContaminationRule:
    """The n-gram size in words, and the percentage of matched words at which a document with a match is contaminated."""

    gram_words: int = 13
    percent: int = 5

    def __post_init__(self) -> None:
        if self.gram_words < 1 or not 0 <= self.percent <= 100:
            raise ValueError("gram_words must be positive, and percent from 0 to 100")


def _words(text: str) -> str:
    return f"regexp_extract_all({ascii_lower(text)}, {literal(_WORD)}, 0)"


def _extract_benchmark_ngrams(benchmark: DataFrame, ngram_size: int) -> DataFrame:
    """Return the distinct (``gram``, ``item``) pairs, where ``gram`` is an n-gram as an array of words."""
    items = benchmark.select(
        *aliased_columns(item="string(item_id)"),
        columns_without_inlining(words=_words(TEXT_OR_EMPTY)),
    ).filter("size(words) > 0")
    starts = items.withColumns(
        exprs(
            first=f"explode(sequence(1, greatest(size(words) - {ngram_size} + 1, 1)))"
        )
    )
    return starts.select(
        *aliased_columns(gram=f"slice(words, first, {ngram_size})"), "item"
    ).distinct()


def _scan(docs: DataFrame, ngrams: DataFrame) -> DataFrame:
    """Return the word windows whose hash matches an n-gram, plus one empty window per row to carry its ``n_words``."""
    lengths = sorted(
        length for (length,) in ngrams.selectExpr("size(gram)").distinct().collect()
    )
    windows = (
        select_keyed_docs(docs)
        .select("doc_id", *DOC_KEY, columns_without_inlining(words=_words("text")))
        .withColumns(exprs(length=f"explode({literal([0, *lengths])})"))
        .filter("length <= size(words)")
        .withColumns(
            exprs(start="explode(sequence(0, if(length = 0, 0, size(words) - length)))")
        )
        .select(
            "doc_id",
            *DOC_KEY,
            "start",
            *aliased_columns(
                n_words="bigint(size(words))", gram="slice(words, start + 1, length)"
            ),
        )
    )
    empty_ngram = create_single_row_df(docs.sparkSession).selectExpr(
        "CAST(array() AS array<string>) AS gram"
    )
    return prefilter_by_keys(
        windows, ngrams.select("gram").union(empty_ngram), ["gram"]
    )


def _score_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule
) -> DataFrame:
    ngrams = checkpoint(_extract_benchmark_ngrams(benchmark, rule.gram_words))
    windows = checkpoint(_scan(docs, ngrams))
    verified = join_lookup(windows.filter("size(gram) > 0"), ngrams, ["gram"], "semi")
    hits = verified.select(
        *DOC_KEY, "gram", "start", *aliased_columns(end="start + size(gram)")
    )
    matched_items = join_lookup(
        hits.select(*DOC_KEY, "gram").distinct(), ngrams, ["gram"]
    )
    items_by_doc = matched_items.groupBy(*DOC_KEY).agg(
        *aliased_columns(items="collect_set(item)")
    )
    word_counts = windows.filter("size(gram) = 0").select("doc_id", *DOC_KEY, "n_words")
    return (
        word_counts.join(merge_spans(hits), DOC_KEY, "left")
        .join(items_by_doc, DOC_KEY, "left")
        .withColumns(
            exprs(spans=SPANS_OR_EMPTY, items="sort_array(coalesce(items, array()))")
        )
        .withColumns(exprs(n_hit=TOTAL_SPAN_LENGTH))
        .withColumns(
            exprs(contaminated=f"n_hit > 0 AND 100 * n_hit >= {rule.percent} * n_words")
        )
    )


def detect_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, ``contaminated``, matched word ``spans`` and ``items`` for every row.

    ``benchmark`` must have ``item_id`` and ``text``. Full texts are compared, ignoring ASCII case and punctuation.
    Null or empty text has no words, so such a document is clean and such an item matches nothing. ``items`` holds the
    distinct matching item ids as sorted strings; an item with a null id still matches but is not listed. Rows are
    scored independently, even if they have a null id or are duplicated. Other columns are ignored. Empty ``docs``
    returns no rows, and an empty ``benchmark`` leaves every document clean.
    """
    return _score_contamination(docs, benchmark, rule).drop(*DOC_KEY)


def without_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Drop the rows that :func:`detect_contamination` flags as contaminated, preserving all columns."""
    return drop_by_key(
        docs, _score_contamination(docs, benchmark, rule).filter("contaminated")
    )


def remove_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Return all rows of ``docs``, removing each matched word and its trailing separators from the text."""
    tokens = f"regexp_extract_all(text, {literal(f'{_WORD}[{_SEPARATORS}]*')}, 0)"
    gap_start = "coalesce(get(spans, at - 1).end, 0)"
    gap_end = "coalesce(get(spans, at).start, size(pieces))"
    gaps = f"transform(sequence(0, size(spans)), at -> slice(pieces, {gap_start} + 1, {gap_end} - {gap_start}))"
    clean_text = (
        f"array_join(flatten(transform(array({tokens}), pieces -> {gaps})[0]), '')"
    )
    leading_separators = f"regexp_extract(text, {literal(f'^[{_SEPARATORS}]*')}, 0)"
    return rewrite_documents(
        docs,
        _score_contamination(docs, benchmark, rule).filter("n_hit > 0"),
        f"concat({leading_separators}, {clean_text})",
    )
