"""Format conversations as training text, using round-trip validation to prevent turn injection.

A message may contain the template's turn delimiters. Each rendered turn is therefore parsed and compared with its
source, and stricter escaping is applied until they match. Text that needs no escaping is left unchanged.
"""

import hashlib
import itertools
import re
from collections.abc import Iterator, Sequence
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varve.llm.batches import Batches, map_rows, iter_rows

ROLE_LABELS = {
    "system": "System",
    "user": "User",
    "assistant": "Assistant",
    "tool": "Tool",
}
FORMATTED_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "block": pa.int64(),
        "part": pa.int64(),
        "text": pa.string(),
        "loss_spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
    }
)
DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)


class Turn(NamedTuple):
    """A single message in a conversation."""

    role: str
    text: str


class ChatTemplate:
    r"""A chat template with the grammar ``(opener label ": " content closer "\n")*``.

    In content, a backslash escapes the opener, the closer or another backslash; any other backslash is literal. The
    label is the capitalised name of a standard role, or the role itself for a custom one. In labels, a backslash
    escapes any character.
    """

    def __init__(self, opener: str = "### ", closer: str = "</turn>"):
        self.opener, self.closer = opener, closer
        delimiters = f"{re.escape(opener)}|{re.escape(closer)}"
        self._control = re.compile(delimiters)
        self._special = re.compile(rf"\\|{delimiters}")
        self._escaped = re.compile(rf"\\(\\|{delimiters})")
        plain_text = rf"[^\\{re.escape(opener[0] + closer[0])}]++"
        content = rf"(?:{plain_text}|\\(?:\\|{delimiters})|(?!{delimiters}).)*+"
        self._turn = re.compile(
            rf"{re.escape(opener)}((?:\w|\\.)*+): ({content}){re.escape(closer)}\n",
            re.DOTALL,
        )
        self._roles = {label: role for role, label in ROLE_LABELS.items()}

    def render(
        self, turns: Sequence[Turn], loss_role: str = "assistant"
    ) -> tuple[str, list[tuple[int, int]]]:
        """Return the rendered text and the code point spans of the messages from ``loss_role``.

        Raises:
            ValueError: If no escaping level passes round-trip validation, meaning the template is ambiguous.
        """
        segments = [segment for turn in turns for segment in self._faithful(turn)]
        ends = list(itertools.accumulate(map(len, segments)))
        spans = [
            span
            for turn, span in zip(turns, zip(ends[0::3], ends[1::3]))
            if turn.role == loss_role
        ]
        text = "".join(segments)
        if self.parse(text) != list(turns):
            raise ValueError(
                "The turns do not survive being joined under this template"
            )
        return text, spans

    def parse(self, text: str) -> list[Turn] | None:
        """Parse text into turns, left to right without backtracking. Return None if it does not match the grammar."""
        turns, position = [], 0
        while match := self._turn.match(text, position):
            label, content = match.groups()
            role = self._roles.get(label) or re.sub(r"(?s)\\(.)", r"\1", label)
            turns.append(Turn(role, self.unescape(content)))
            position = match.end()
        return turns if position == len(text) else None

    def unescape(self, content: str) -> str:
        """Recover the original message from a turn's escaped content."""
        return self._escaped.sub(r"\1", content)

    def _faithful(self, turn: Turn) -> tuple[str, str, str]:
        """Return a turn's prefix, content and suffix, using the lowest escaping level that round-trips."""
        for content in self._spellings(turn.text):
            for label in (
                ROLE_LABELS.get(turn.role, turn.role),
                re.sub(r"^\w|\W", r"\\\g<0>", turn.role),
            ):
                segments = (f"{self.opener}{label}: ", content, f"{self.closer}\n")
                if self.parse("".join(segments)) == [turn]:
                    return segments
        raise ValueError("A turn cannot be written unambiguously under this template")

    def _spellings(self, text: str) -> Iterator[str]:
        yield text
        yield self._control.sub(r"\\\g<0>", text)
        yield self._special.sub(r"\\\g<0>", text)


def format_conversations(
    turns: DataFrame, template: ChatTemplate = ChatTemplate(), max_turns: int = 512
) -> DataFrame:
    """Render ``turns`` (``conv_id``, ``turn``, ``role``, ``text``) as ``text``, with the assistant's ``loss_spans``.

    A conversation whose turn numbers are all below ``max_turns`` produces one row. Longer conversations are
    partitioned by ``block`` of turn numbers, with at most ``max_turns`` turns per row. To reconstruct one, concatenate
    its texts ordered by ``block`` (nulls last) and ``part``.

    Null roles and texts are treated as empty strings. Null turn numbers sort last, ties are broken by role and text,
    and duplicate rows are preserved. Rows with a null ``conv_id`` form a single conversation. Other columns are
    ignored, and empty input produces empty output.
    """

    def render_partition(batches: Batches) -> Iterator[tuple]:
        for key, rows in itertools.groupby(iter_rows(batches), itemgetter(0, 1)):
            for part, indexed_rows in itertools.groupby(
                enumerate(rows), lambda item: item[0] // max_turns
            ):
                yield *key, part, *template.render(
                    [Turn(*row[3:]) for _, row in indexed_rows]
                )

    keyed = turns.selectExpr(
        "bigint(conv_id)",
        f"turn DIV {max_turns} AS block",
        "turn",
        "nvl(role, '') AS role",
        "nvl(text, '') AS text",
    )
    partitioned = keyed.repartition("conv_id", "block")
    return map_rows(
        partitioned.sortWithinPartitions(
            "conv_id", F.asc_nulls_last("turn"), "role", "text"
        ),
        render_partition,
        FORMATTED_SCHEMA,
    )


def compute_conversation_digests(
    formatted: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute counts and SHA-256 digests for validating each formatted conversation against its source.

    ``turns_sha256`` covers the role and text of every parsed turn, each followed by a newline. ``loss_chars`` and
    ``loss_sha256`` cover the unescaped text within the loss spans. Hashing is order-dependent, so all parts of a
    conversation are streamed through a single task, one part at a time.
    """

    def digest_partition(batches: Batches) -> Iterator[tuple]:
        for conv_id, parts in itertools.groupby(iter_rows(batches), itemgetter(0)):
            turns_hash = hashlib.sha256()
            loss_hash = hashlib.sha256()
            n_turns = loss_chars = formatted_chars = 0
            for *_, text, spans in parts:
                turns = template.parse(text)
                if turns is None:
                    raise ValueError(
                        f"Conversation {conv_id} does not follow the template"
                    )
                loss_text = "".join(
                    template.unescape(text[span["start"] : span["end"]])
                    for span in spans
                )
                turns_hash.update(
                    "".join(f"{turn.role}\n{turn.text}\n" for turn in turns).encode()
                )
                loss_hash.update(loss_text.encode())
                n_turns += len(turns)
                loss_chars += len(loss_text)
                formatted_chars += len(text)
            yield conv_id, n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), formatted_chars

    partitioned = formatted.select(*FORMATTED_SCHEMA.names).repartition("conv_id")
    return map_rows(
        partitioned.sortWithinPartitions("conv_id", F.asc_nulls_last("block"), "part"),
        digest_partition,
        DIGEST_SCHEMA,
    )
