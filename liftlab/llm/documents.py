"""Shared helpers for keying, joining, filtering and deduplicating document tables.

A document is identified by ``DOC_KEY``: its id and a hash of its text. This distinguishes rows with null or duplicate
ids, and null ids sort last. Other columns are dropped or nested in a struct up front to avoid name collisions.
"""

from __future__ import annotations

import string

from pyspark.sql import DataFrame

from liftlab.functions.expressions import exprs, aliased_columns
from liftlab.operators.skew import join_lookup, prefilter_with_bloom
from liftlab.scratch import checkpoint

DOC_KEY = ["doc", "variant"]
NULL_ID_SENTINEL = 2**63 - 1
_REQUESTS_PER_REPLICA = 256

TEXT_OR_EMPTY = "coalesce(string(text), '')"
_DOC_KEY_EXPRS = {
    "doc_id": "bigint(doc_id)",
    "doc": f"coalesce(bigint(doc_id), {NULL_ID_SENTINEL}L)",
    "variant": f"xxhash64({TEXT_OR_EMPTY}, doc_id IS NULL)",
    "text": TEXT_OR_EMPTY,
}


def ascii_lower(text: str) -> str:
    """Return SQL that lowercases only A to Z. Pure ASCII text uses ``lower``, which is equivalent and faster."""
    translate_expr = (
        f"translate({text}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
    )
    return f"if(octet_length({text}) = length({text}), lower({text}), {translate_expr})"


def select_keyed_docs(docs: DataFrame, **extra_exprs: str) -> DataFrame:
    """Select ``doc_id``, ``DOC_KEY``, ``text`` (empty if null) and any ``extra_exprs`` over the input columns."""
    return docs.select(*aliased_columns(**_DOC_KEY_EXPRS, **extra_exprs))


def select_keyed_rows(docs: DataFrame, **extra_exprs: str) -> DataFrame:
    """Like :func:`select_keyed_docs`, with the original row in a ``row`` struct. Select ``row.*`` to restore it."""
    return select_keyed_docs(docs, row="struct(*)", **extra_exprs)


def _prefilter_requested_texts(requests: DataFrame, docs: DataFrame) -> DataFrame:
    return prefilter_with_bloom(
        select_keyed_docs(docs).drop("doc_id"), requests, ["doc"]
    )


def join_texts(requests: DataFrame, docs: DataFrame) -> DataFrame:
    """Join each request to its document's ``text``.

    A Bloom filter drops most unrequested texts before the shuffle. ``requests`` is read twice.
    """
    return requests.join(
        _prefilter_requested_texts(requests, docs).dropDuplicates(DOC_KEY), DOC_KEY
    )


def join_texts_salted(requests: DataFrame, docs: DataFrame) -> DataFrame:
    """Like :func:`join_texts`, but for skewed requests: hot keys are salted and their texts replicated across tasks."""
    replica_counts = requests.groupBy(*DOC_KEY).agg(
        *aliased_columns(copies=f"ceil(count(*) / {_REQUESTS_PER_REPLICA})")
    )
    hot_keys = checkpoint(replica_counts.filter("copies > 1"))

    def add_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        return (
            join_lookup(df, hot_keys, DOC_KEY, "left")
            .withColumns(exprs(copy=salt_expr))
            .drop("copies")
        )

    salted_requests = add_salt(
        requests, f"pmod(xxhash64({', '.join(requests.columns)}), coalesce(copies, 1))"
    )
    texts = add_salt(
        _prefilter_requested_texts(requests, docs),
        "explode(sequence(0, coalesce(copies, 1) - 1))",
    )
    return salted_requests.join(
        texts.dropDuplicates([*DOC_KEY, "copy"]), [*DOC_KEY, "copy"]
    ).drop("copy")


def drop_by_key(docs: DataFrame, keys_to_drop: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``DOC_KEY`` is not in ``keys_to_drop``."""
    return join_lookup(
        select_keyed_rows(docs), keys_to_drop.select(*DOC_KEY), DOC_KEY, "anti"
    ).select("row.*")


def deduplicate_mostly_retained(
    docs: DataFrame, all_keys: DataFrame, keys_to_keep: DataFrame
) -> DataFrame:
    """Like :func:`deduplicate_by_key`, but optimized for when most rows are retained.

    ``all_keys`` must hold the ``DOC_KEY`` of every row. Only dropped or duplicated keys are joined to the texts, which
    avoids shuffling the texts as long as that key set is small.
    """
    key_status = (
        all_keys.groupBy(*DOC_KEY)
        .count()
        .join(
            keys_to_keep.select(*DOC_KEY, *aliased_columns(stays="true")),
            DOC_KEY,
            "left",
        )
    )
    affected_keys = checkpoint(key_status.filter("stays IS NULL OR count > 1"))
    unaffected_docs = drop_by_key(docs, affected_keys)
    duplicate_keys = affected_keys.filter("stays").select(*DOC_KEY)
    if duplicate_keys.isEmpty():
        return unaffected_docs
    duplicate_rows = join_lookup(
        select_keyed_rows(docs).select(*DOC_KEY, "row"), duplicate_keys, DOC_KEY, "semi"
    )
    return unaffected_docs.union(duplicate_rows.dropDuplicates(DOC_KEY).select("row.*"))


def deduplicate_by_key(docs: DataFrame, keys_to_keep: DataFrame) -> DataFrame:
    """Return one row of ``docs`` for each ``DOC_KEY`` in ``keys_to_keep``, even if the row is duplicated."""
    return (
        select_keyed_rows(docs)
        .select(*DOC_KEY, "row")
        .join(keys_to_keep, DOC_KEY, "semi")
        .dropDuplicates(DOC_KEY)
        .select("row.*")
    )
