"""Detect credentials in text using only Spark SQL.

A credential has up to three parts: an identifier, a secret and the endpoint they give access to. A *strong* part is
always reported. A *weak* part, such as a user name, a URL or a four-digit PIN, is ordinary text by itself, so it is
reported only if an interval join finds a complementary part in the same scope: a secret for an identifier or endpoint,
and vice versa. Two parts share a scope if they are close together in the same paragraph.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame

from liftlab.functions.expressions import (
    columns_without_inlining,
    exprs,
    literal,
    aliased_columns,
    explode_rows,
    over_clause,
    struct,
)
from liftlab.llm.documents import DOC_KEY, select_keyed_docs
from liftlab.llm.spans import (
    PRECEDING_ROWS_FRAME,
    merge_spans,
    rewrite_documents,
    text_outside_spans_expr,
)
from liftlab.scratch import checkpoint

MAX_LINK_DISTANCE = 200


class CredentialPattern(NamedTuple):
    """A regex for one kind of credential part.

    The span is the pattern's only capture group, which must end the match. ``shortest`` is its minimum length.
    """

    name: str
    role: str
    strong: bool
    pattern: str
    shortest: int = 1


_ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""
_SECRET_KEYWORDS = r"pass(?:word|wd|phrase)?|pwd|\bpin|secret|token"
_USER_KEYWORDS = "user(?:_?name|_?id)?|login|account|(?:client|key)_?id"
_BASE64 = "[A-Za-z0-9+/_-]"
# Match a long token that mixes cases or digits within a word, which rules out hyphenated titles.
_HIGH_ENTROPY_LOOKAHEAD = rf"(?<!{_BASE64})(?={_BASE64}{{32}})(?={_BASE64}*[0-9])(?={_BASE64}*[a-z](?:[A-Z]|[0-9]+[A-Za-z]))"
# Skip a URL up to its query string by consuming it as a match with an empty span.
_URL_PATH = r"""://[^\s?#"']*+"""
_HOST = r"[A-Za-z0-9][A-Za-z0-9.-]*[A-Za-z0-9](?::[0-9]+)?"

# Order matters: findings with the same start offset are listed in this order.
CREDENTIAL_PATTERNS = (
    CredentialPattern(
        "assign",
        "secret",
        True,
        rf"(?i:password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}([A-Za-z0-9+/_.=-]+)",
        6,
    ),
    CredentialPattern("access", "identifier", True, "(AKIA[A-Z0-9]{16,})"),
    CredentialPattern("hex", "secret", True, "([0-9a-f]{24,})"),
    CredentialPattern(
        "phrase",
        "secret",
        False,
        rf"""(?i:{_SECRET_KEYWORDS}){_ASSIGNMENT_PATTERN}([^\s"',;]+)""",
    ),
    CredentialPattern(
        "blob",
        "secret",
        False,
        rf"(?:{_URL_PATH}|{_HIGH_ENTROPY_LOOKAHEAD})({_BASE64}*=*)",
    ),
    CredentialPattern("url_password", "secret", False, r"://[^\s/:@]*:([^\s/@]+)(?=@)"),
    CredentialPattern(
        "user",
        "identifier",
        False,
        rf"(?i:{_USER_KEYWORDS}){_ASSIGNMENT_PATTERN}([\w.@+-]+)",
    ),
    CredentialPattern("url_user", "identifier", False, r"://([^\s/:@]+)(?=:[^\s/@]+@)"),
    CredentialPattern("url_host", "endpoint", False, rf"://(?:[^\s/@]*@)?({_HOST})"),
    CredentialPattern(
        "host",
        "endpoint",
        False,
        rf"(?i:host(?:name)?|server|endpoint){_ASSIGNMENT_PATTERN}(?![A-Za-z]+://)({_HOST})",
    ),
    CredentialPattern(
        "address",
        "endpoint",
        False,
        r"(?<![0-9.])([0-9]{1,3}(?:\.[0-9]{1,3}){3}:[0-9]+)",
    ),
    CredentialPattern("blank_line", "boundary", False, r"(\n[\t\r\x20]*\n)"),
)

_SINCE_LAST_MATCH = r"\G(?s).*?"
_PART_COLUMNS = ["kind", "match_start", "start", "end"]


def _pattern_field(field: str) -> str:
    """Return SQL that looks up ``field`` of the pattern indexed by the ``kind`` column."""
    return f"{literal([getattr(spec, field) for spec in CREDENTIAL_PATTERNS])}[kind]"


def _extract_matches(leading: bool) -> str:
    """Return SQL that extracts matches of the strong and secret patterns if ``leading``, or of the others if not.

    Spark does not expose match offsets, so each match records its ``size`` and its ``advance``: the distance from the
    end of the previous match to its own end, found by matching again from there.
    A strong part's ``extent`` is the length of the full match, which for an assignment starts at the name.
    """

    def build_matches_expr(index: int, spec: CredentialPattern) -> str:
        values = f"regexp_extract_all(text, {literal(spec.pattern)}, 1)"
        segments = (
            f"regexp_extract_all(text, {literal(_SINCE_LAST_MATCH + spec.pattern)}, 0)"
        )
        size = "length(found[at])"
        extent = (
            f"length(regexp_extract(stride, {literal(spec.pattern)}, 0))"
            if spec.strong
            else size
        )
        match = struct(
            kind=str(index),
            place="at",
            size=size,
            extent=extent,
            advance="length(stride)",
        )
        matches_expr = f"if(size(found) = 0, array(), transform({segments}, (stride, at) -> {match}))"
        return f"transform(array({values}), found -> {matches_expr})[0]"

    selected_patterns = [
        (i, spec)
        for i, spec in enumerate(CREDENTIAL_PATTERNS)
        if (spec.strong or spec.role == "secret") == leading
    ]
    return f"concat({', '.join(build_matches_expr(*entry) for entry in selected_patterns)})"


def _scan(docs: DataFrame) -> DataFrame:
    """Return each row's ``matches``. The remaining patterns run only on texts with a strong or secret match."""
    first_pass = select_keyed_docs(docs).select(
        "doc_id",
        *DOC_KEY,
        "text",
        columns_without_inlining(leads=_extract_matches(leading=True)),
    )
    matches = (
        f"if(size(leads) = 0, leads, concat(leads, {_extract_matches(leading=False)}))"
    )
    return checkpoint(
        first_pass.select("doc_id", *DOC_KEY, *aliased_columns(matches=matches))
    )


def _parts(scanned: DataFrame) -> DataFrame:
    """Return the parts with their offsets and ``paragraph``, dropping weak parts nested in another of the same role."""
    matches = (
        scanned.filter("size(matches) > 0")
        .dropDuplicates(DOC_KEY)
        .selectExpr(*DOC_KEY, "inline(matches)")
    )
    with_offsets = (
        matches.withColumns(
            exprs(end=f"int(sum(advance) {over_clause([*DOC_KEY, 'kind'], 'place')})")
        )
        .withColumns(exprs(start="end - size", match_start="end - extent"))
        .withColumns(
            exprs(role=_pattern_field("role"), strong=_pattern_field("strong"))
        )
        .filter(f"size >= {_pattern_field('shortest')}")
    )
    context_cols = exprs(
        paragraph=f"count_if(role = 'boundary') {over_clause(DOC_KEY, 'start')}",
        within=f"coalesce(end <= max(end) {over_clause([*DOC_KEY, 'role'], 'start, kind', PRECEDING_ROWS_FRAME)}, false)",
    )
    parts = with_offsets.withColumns(context_cols).filter(
        "role != 'boundary' AND (strong OR NOT within)"
    )
    return checkpoint(
        parts.select(*DOC_KEY, "paragraph", "role", "strong", *_PART_COLUMNS)
    )


def _link_secrets(parts: DataFrame, reach: int) -> DataFrame:
    """Join each ``secret`` to every non-overlapping identifier or endpoint (``partner``) in its scope.

    The range join is binned into blocks of ``reach`` characters, so only nearby parts are compared in long paragraphs.
    """

    def explode_blocks(df: DataFrame, alias: str, margin: int) -> DataFrame:
        blocks = f"explode(sequence(greatest(start - {margin}, 0) DIV {reach}, (end + {margin}L) DIV {reach}))"
        return df.select(
            *DOC_KEY,
            "paragraph",
            *aliased_columns(**{alias: struct("role", *_PART_COLUMNS)}, block=blocks),
        )

    secrets = explode_blocks(parts.filter("role = 'secret'"), "secret", reach)
    partners = explode_blocks(parts.filter("role != 'secret'"), "partner", 0)
    in_range = f"partner.start - secret.end <= {reach} AND secret.start - partner.end <= {reach}"
    no_overlap = "(partner.start >= secret.end OR secret.start >= partner.end)"
    return secrets.join(partners, [*DOC_KEY, "paragraph", "block"]).filter(
        f"{in_range} AND {no_overlap}"
    )


def _build_findings(scanned: DataFrame, reach: int) -> DataFrame:
    """Return all strong or linked parts, with the roles each is linked to in ``linked_to``."""
    if reach < 1:
        raise ValueError("reach must be positive")
    parts = _parts(scanned)
    link_sides = explode_rows(
        [
            {"part": "secret", "other": "partner.role"},
            {"part": "partner", "other": "secret.role"},
        ]
    )
    linked = (
        _link_secrets(parts, reach)
        .select(*DOC_KEY, link_sides)
        .select(*DOC_KEY, "part.*", "other")
    )
    reported = linked.unionByName(
        parts.filter("strong").select(*DOC_KEY, "role", *_PART_COLUMNS),
        allowMissingColumns=True,
    )
    return reported.groupBy(*DOC_KEY, "role", *_PART_COLUMNS).agg(
        *aliased_columns(linked_to="sort_array(collect_set(other))")
    )


def find_credentials(
    docs: DataFrame, reach: int = MAX_LINK_DISTANCE, whole_assignments: bool = False
) -> DataFrame:
    """Return ``doc_id`` and a ``findings`` array for every row.

    Each finding has ``kind``, ``role``, ``start``, ``end`` and ``linked_to``. Offsets count code points in the full
    text, and linked parts are at most ``reach`` code points apart. Findings are sorted by start offset, then by their
    order in ``CREDENTIAL_PATTERNS``. Null or empty text has no findings. Rows are scanned independently, even if they
    have a null id or are duplicated. Other columns are ignored, and empty input returns no rows.

    An ``assign`` finding spans the assigned value, or starts at the name if ``whole_assignments`` is set. Linking
    always uses the span of the value.
    """
    scanned = _scan(docs)
    findings = _build_findings(scanned, reach).withColumns(
        exprs(start="match_start" if whole_assignments else "start")
    )
    sorted_findings = f"sort_array(collect_list({struct('start', 'kind', 'end', 'role', 'linked_to', name=_pattern_field('name'))}))"
    finding = struct(
        kind="one.name",
        **{field: f"one.{field}" for field in ("role", "start", "end", "linked_to")},
    )
    findings_by_doc = findings.groupBy(*DOC_KEY).agg(
        *aliased_columns(findings=f"transform({sorted_findings}, one -> {finding})")
    )
    return scanned.join(findings_by_doc, DOC_KEY, "left").select(
        "doc_id", *aliased_columns(findings="coalesce(findings, array())")
    )


def redact_credentials(
    docs: DataFrame, mask: str = "[REDACTED]", reach: int = MAX_LINK_DISTANCE
) -> DataFrame:
    """Return all rows of ``docs``, merging the spans from :func:`find_credentials` and replacing each with ``mask``."""
    spans = merge_spans(_build_findings(_scan(docs), reach))
    return rewrite_documents(
        docs, spans, f"array_join({text_outside_spans_expr('text')}, {literal(mask)})"
    )
