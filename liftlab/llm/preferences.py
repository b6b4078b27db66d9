"""Format pairs of chosen and rejected conversations for preference training.

The prompt is the common prefix of the two conversations' turns, and is rendered once. The remaining turns on each
side form its completion, with a loss mask that is 1 only on assistant tokens.

The first divergent turn is found by aggregating turn digests, so the texts are shuffled only once. Each pair produces
one row, regardless of its turn numbers. Only conversations that exceed the per-row message limit are sorted across
multiple tasks and split into several rows, which concatenate to the equivalent single row.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import cycle

import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame

from liftlab.functions.expressions import exprs, literal, aliased_columns, struct
from liftlab.llm.documents import TEXT_OR_EMPTY
from liftlab.llm.tasks import WorkerModelCache, read_ranks, slice_by_bytes
from liftlab.llm.workspace import materialize, workspace
from liftlab.operators.ordered import with_running_totals
from liftlab.operators.skew import join_lookup
from liftlab.scratch import checkpoint
from liftlab.session import get_shuffle_partitions

# Pre-tokenization pattern that byte-level BPE vocabularies apply before merging bytes.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# The tokenizer's regex engine overflows on very long whitespace runs, so the equivalent pre-token is split out here.
# Unlike Python, that engine does not treat the four ASCII separator characters as whitespace.
_LONG_WHITESPACE_PATTERN = re.compile(
    r"(?<![^\S\x1c-\x1f])([^\S\x1c-\x1f]{1000,})(?![\S\x1c-\x1f])"
)

_SIDES = {"chosen": 1, "rejected": 2}
_SECTIONS = ("prompt", *_SIDES)
_SLICE_BYTES = 1 << 19


@dataclass(frozen=True)
class ChatFormat:
    """Chat template that renders a turn as ``opening``, the role, a newline, the text, ``closing`` and a newline.

    The two special tokens get the first ids after the ``.tiktoken`` vocabulary. ``trained_role`` is the role whose text
    and closing token are unmasked, and ``part_turns`` is the maximum number of messages per column of an output row.
    """

    vocabulary: str = "byte_bpe_50k.tiktoken"
    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>"
    trained_role: str = "assistant"
    part_turns: int = 65_536

    def __post_init__(self) -> None:
        if self.part_turns < 1:
            raise ValueError("part_turns must be positive")

    def rendered(self, turns: str) -> str:
        """Return a SQL expression that renders an array of turns as text."""
        turn_expr = rf"concat({literal(self.opening)}, one.role, '\n', one.text, {literal(self.closing)}, '\n')"
        return f"array_join(transform({turns}, one -> {turn_expr}), '')"


class TurnEncoder:
    """Encode turns as token ids and masks. Roles and texts are encoded as ordinary text to prevent special token injection."""

    def __init__(
        self, ranks: dict[bytes, int], opening: str, closing: str, trained_role: str
    ):
        self._opening = max(ranks.values()) + 1
        self._closing = max(ranks.values()) + 2
        special_tokens = {opening: self._opening, closing: self._closing}
        self.encoding = tiktoken.Encoding(
            "chat",
            pat_str=_SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=special_tokens,
        )
        self._unsplit = tiktoken.Encoding(
            "piece", pat_str="(?s).+", mergeable_ranks=ranks, special_tokens={}
        )
        self._trained_role = trained_role
        self._line_break = ranks[b"\n"]

    def _ordinary(self, text: str) -> list[int]:
        segments = zip(
            cycle((self.encoding, self._unsplit)), _LONG_WHITESPACE_PATTERN.split(text)
        )
        return [
            token
            for encoding, segment in segments
            for token in encoding.encode_ordinary(segment)
        ]

    def encode(self, turns: list[dict]) -> tuple[list[int], list[int]]:
        """Return the token ids and loss mask of the rendered turns."""
        ids, mask = [], []
        for turn in turns:
            header = [self._opening, *self._ordinary(turn["role"]), self._line_break]
            body = [*self._ordinary(turn["text"]), self._closing]
            ids += [*header, *body, self._line_break]
            mask += (
                [0] * len(header)
                + [int(turn["role"] == self._trained_role)] * len(body)
                + [0]
            )
        return ids, mask


def _extract_turns(chosen: DataFrame, rejected: DataFrame) -> DataFrame:
    turn_columns = aliased_columns(
        turn="coalesce(bigint(turn), -1)",
        role="coalesce(string(role), 'unknown')",
        text=TEXT_OR_EMPTY,
    )
    sides = zip((chosen, rejected), _SIDES.values())
    chosen_turns, rejected_turns = (
        df.select(
            *aliased_columns(pair=struct("conv_id"), side=str(bit)), *turn_columns
        )
        for df, bit in sides
    )
    return chosen_turns.union(rejected_turns)


def _find_divergence_turns(turns: DataFrame, chat_format: ChatFormat) -> DataFrame:
    """Return each pair's ``status``, first divergent turn (``fork``) and whether it exceeds the per-row limit (``crowded``)."""
    digest_expr = "unhex(sha2(concat(sha2(role, 256), text), 256))"
    digest_columns = aliased_columns(
        trained=f"role = {literal(chat_format.trained_role)}", digest=digest_expr
    )
    messages = turns.groupBy("pair", "turn", *digest_columns).agg(
        *aliased_columns(sides="bit_or(side)")
    )
    divergence_expr = f"min(turn) FILTER (WHERE sides != {sum(_SIDES.values())})"
    has_answer_exprs = (
        f"max(turn) FILTER (WHERE trained AND (sides & {bit}) > 0) >= {divergence_expr}"
        for bit in _SIDES.values()
    )
    status_expr = f"CASE WHEN {divergence_expr} IS NULL THEN 'identical' WHEN {' AND '.join(has_answer_exprs)} THEN 'ok' ELSE 'no_answer' END"
    divergences = messages.groupBy("pair").agg(
        *aliased_columns(
            status=status_expr,
            fork=divergence_expr,
            crowded=f"count(*) > {chat_format.part_turns}",
        )
    )
    # Writing to a table releases the digest shuffle before the text shuffle starts.
    with workspace(turns.sparkSession) as store:
        return checkpoint(store(divergences))


def _split_oversized_pairs(turns: DataFrame, chat_format: ChatFormat) -> DataFrame:
    """Assign each turn of an oversized pair a ``part`` by its rank within its section, using a distributed sort."""
    sort_keys = ["pair", "section", "turn", "role", "text"]
    num_partitions = get_shuffle_partitions(turns.sparkSession)
    sorted_turns = (
        turns.distinct()
        .repartitionByRange(num_partitions, *sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    ranking_columns = exprs(
        task="spark_partition_id()", place="monotonically_increasing_id()", message="1"
    )
    ranked = with_running_totals(
        materialize(sorted_turns.withColumns(ranking_columns)),
        "place",
        ["message"],
        sort_keys[:2],
        band="task",
    )
    return ranked.select(
        *turns.columns,
        *aliased_columns(part=f"(message_upto - 1) DIV {chat_format.part_turns}"),
    )


def _with_token_ids(pairs: DataFrame, chat_format: ChatFormat) -> DataFrame:
    """Replace each section's turns with token ids, and add loss masks for the completions."""
    encoder_args = (
        read_ranks(chat_format.vocabulary),
        chat_format.opening,
        chat_format.closing,
        chat_format.trained_role,
    )
    encoder = WorkerModelCache(pairs.sparkSession, TurnEncoder, *encoder_args)
    turn_columns = [f"{name}_turns" for name in _SECTIONS]

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pc.binary_join_element_wise(
                *(batch[name].cast(pa.string()) for name in _SECTIONS), ""
            )
            for chunk in slice_by_bytes(batch, texts, _SLICE_BYTES):
                for name in _SECTIONS:
                    ids, masks = zip(
                        *map(encoder.get().encode, chunk[f"{name}_turns"].to_pylist())
                    )
                    chunk = chunk.append_column(
                        f"{name}_ids", pa.array(ids, pa.list_(pa.int32()))
                    )
                    if name in _SIDES:
                        chunk = chunk.append_column(
                            f"{name}_mask", pa.array(masks, pa.list_(pa.int8()))
                        )
                yield chunk.drop_columns(turn_columns)

    completion_fields = (
        f"{side}_ids array<int>, {side}_mask array<tinyint>" for side in _SIDES
    )
    output_fields = [
        pairs.drop(*turn_columns).schema.toDDL(),
        "prompt_ids array<int>",
        *completion_fields,
    ]
    return pairs.mapInArrow(encode_batches, ", ".join(output_fields))


def format_preferences(
    chosen: DataFrame, rejected: DataFrame, chat_format: ChatFormat = ChatFormat()
) -> DataFrame:
    """Build preference pairs from two tables of ``conv_id``, ``turn``, ``role`` and ``text``, matched on ``conv_id`` and ``turn``.

    Each output row has ``conv_id``, ``part``, ``status``, ``fork``, the ``prompt``, ``chosen`` and ``rejected`` texts,
    their ``_ids``, and a ``_mask`` for each completion. A pair is a single row with ``part`` 0, unless one of its three
    texts has more than ``chat_format.part_turns`` messages, in which case each column continues from the previous part.

    ``status`` is ``ok``; ``identical`` if both sides match on every turn, making the whole conversation the prompt; or
    ``no_answer`` if either side has no assistant turn from ``fork`` onward, for example because that side is missing.
    Texts are never truncated, and null text is treated as empty. A null role becomes ``unknown``, a null turn becomes
    -1, and rows with a null ``conv_id`` form one conversation. Rows are deduplicated, and distinct rows with the same
    turn number are ordered by role and text. Other columns are ignored, and empty input returns no rows.
    """
    turns = _extract_turns(chosen, rejected)
    divergences = _find_divergence_turns(turns, chat_format)
    section_column = exprs(section="if(coalesce(turn < fork, true), 0, side)")
    turns = join_lookup(turns, divergences, ["pair"]).withColumns(section_column)
    turns = turns.filter(f"section > 0 OR side = {_SIDES['chosen']}").drop("side")
    parts = turns.filter("NOT crowded").withColumns(exprs(part="0L"))
    if not divergences.filter("crowded").isEmpty():
        parts = parts.unionByName(
            _split_oversized_pairs(turns.filter("crowded"), chat_format)
        )

    collect_template = (
        "sort_array(collect_set(struct(turn, role, text)) FILTER (WHERE section = {}))"
    )
    turn_aggs = {
        f"{name}_turns": collect_template.format(index)
        for index, name in enumerate(_SECTIONS)
    }
    pairs = parts.groupBy("pair", "part", "status", "fork").agg(
        *aliased_columns(**turn_aggs)
    )
    text_columns = aliased_columns(
        **{name: chat_format.rendered(f"{name}_turns") for name in _SECTIONS}
    )
    return _with_token_ids(
        pairs.select(
            "pair.conv_id", "part", "status", "fork", *turn_aggs, *text_columns
        ),
        chat_format,
    )
