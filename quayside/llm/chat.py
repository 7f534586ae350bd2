"""Chat turns with typed content parts as training text, with loss mask and attachment references.

A turn's content is a list of parts: text, image, audio or document. A visitor flattens them in
order: text is escaped, any other part becomes a placeholder whose reference and expanded token
count are recorded. Turns look like ``<s>[INST]role[/INST]content</s>``. Inside roles and texts a
backslash is doubled and one is put into every control string, also into a beginning of one at
a text's end, which the next part might complete. So the output can be read back.
The loss covers the text parts of assistant turns.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.workers import map_batches

PLACEHOLDERS = {"image": "<image>", "audio": "<audio>", "document": "<document>"}
_CONTROL = re.compile(r"([<\[])(?=/?s>|/?INST\]|(?:image|audio|document)>|[^>\]]{0,8}\Z)")
_ESCAPED = re.compile(r"\\(\\?)")
_TURN = re.compile(r"<s>\[INST\](.*?)\[/INST\](.*?)</s>", re.DOTALL)
FORMATTED = ("conv_id long, text string, loss array<struct<start: long, length: long>>, "
             "attachments array<struct<position: long, type: string, reference: string, tokens: long>>, "
             "attachment_tokens long")


def escape(text: str) -> str:
    return _CONTROL.sub(r"\1\\", text.replace("\\", "\\\\"))


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


class ConversationWriter:
    """Visits the parts of one conversation in order and builds its text, mask and references."""

    def __init__(self):
        self.pieces, self.length = [], 0
        self.loss, self.attachments = [], []

    def turn(self, role: str | None, parts: list[dict] | None) -> None:
        self._write(f"<s>[INST]{escape(role or '')}[/INST]")
        for part in parts or []:
            visit = self.text if part["type"] == "text" else self.attachment
            visit(part, role == "assistant")
        self._write("</s>")

    def text(self, part: dict, learned: bool) -> None:
        written = escape(part["value"] or "")
        if learned:
            self.loss.append({"start": self.length, "length": len(written)})
        self._write(written)

    def attachment(self, part: dict, learned: bool) -> None:
        """A placeholder; the part's reference is kept beside the text with its place and token count."""
        if part["type"] not in PLACEHOLDERS:
            raise ValueError(f"unknown content part: {part['type']}")
        self.attachments.append({"position": self.length, "type": part["type"], "reference": part["value"],
                                 "tokens": part["tokens"] or 0})
        self._write(PLACEHOLDERS[part["type"]])

    def _write(self, piece: str) -> None:
        self.pieces.append(piece)
        self.length += len(piece)


def format_conversations(turns: DataFrame) -> DataFrame:
    """(conv_id, turn, role, parts) -> one row per conversation: text, loss spans, attachments.

    ``parts`` is an array of (type, value, tokens): value is the text or the attachment's
    reference. Positions and lengths count code points. Turns are ordered by ``turn``, ties by
    role and parts; repeated rows stay. NULL roles and texts are empty; rows without conv_id form
    one conversation. A conversation is one training example and so one row.
    """
    whole = turns.groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(
        F.sort_array(F.collect_list(F.struct("turn", "role", "parts"))).alias("turns"))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = []
            for conversation in batch.column(1).to_pylist():
                writer = ConversationWriter()
                for turn in conversation:
                    writer.turn(turn["role"], turn["parts"])
                done.append(writer)
            span = pa.struct([("start", pa.int64()), ("length", pa.int64())])
            reference = pa.struct([("position", pa.int64()), ("type", pa.string()), ("reference", pa.string()),
                                   ("tokens", pa.int64())])
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array(["".join(w.pieces) for w in done], pa.string()),
                pa.array([w.loss for w in done], pa.list_(span)),
                pa.array([w.attachments for w in done], pa.list_(reference)),
                pa.array([sum(a["tokens"] for a in w.attachments) for w in done], pa.int64())],
                ["conv_id", "text", "loss", "attachments", "attachment_tokens"])

    return map_batches(whole, rows, FORMATTED)


def read_turns(text: str) -> list[tuple[str, str]]:
    """(role, content) of every turn of a formatted conversation; placeholders stay in the content."""
    return [(unescape(role), unescape(content)) for role, content in _TURN.findall(text)]


def text_turns(conversations: DataFrame) -> DataFrame:
    """(conv_id, turn, role, text) as turns with one text part each."""
    part = F.struct(F.lit("text").alias("type"), F.coalesce("text", F.lit("")).alias("value"),
                    F.lit(None).cast("long").alias("tokens"))
    return conversations.select("conv_id", "turn", "role", F.array(part).alias("parts"))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Formats text conversations and returns checksums of what is read back from the output.

    ``turns_sha256`` covers role, newline, text, newline of each turn; ``loss_sha256`` and
    ``loss_chars`` the unescaped text under the loss mask.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text, loss in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                turns = read_turns(text)
                learned = "".join(unescape(text[s["start"]:s["start"] + s["length"]]) for s in loss)
                found.append((len(turns), _sha256("".join(f"{r}\n{t}\n" for r, t in turns)), len(learned),
                              _sha256(learned), len(text)))
            names = ["n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
            kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            columns = list(zip(*found)) or [[]] * len(names)
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, k) for c, k in zip(columns, kinds))],
                                             ["conv_id", *names])

    return map_batches(format_conversations(text_turns(conversations)).select("conv_id", "text", "loss"), rows,
                       "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
                       "formatted_chars long")


def _sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()
