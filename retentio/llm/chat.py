"""Conversations as token ids with a loss mask, and back."""

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

# Strings that steer a model in common chat formats. Those of this template come first, in the order of their ids.
TURN, CONTENT, END = "<|turn|>", "<|content|>", "</s>"
CONTROL_STRINGS = (TURN, CONTENT, END, "<s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "<|im_start|>", "<|im_end|>", "<|endoftext|>")
_CONTROL = re.compile("|".join(re.escape(s[0]) + r"\\*" + re.escape(s[1:]) for s in CONTROL_STRINGS))
_ESCAPED = re.compile("|".join(re.escape(s[0]) + r"\\+" + re.escape(s[1:]) for s in CONTROL_STRINGS))


def escape(text: str) -> str:
    r"""Break every control string in ``text`` by a backslash after its first character.

    A string that is already broken gets one backslash more, so
    :func:`unescape` restores every text exactly.
    """
    return _CONTROL.sub(lambda m: m[0][0] + "\\" + m[0][1:], text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(lambda m: m[0][0] + m[0][2:], text)


@dataclass
class ChatTemplate:
    """``<|turn|>role<|content|>text</s>`` per turn, over a byte-level tokenizer.

    Roles and texts are encoded apart from the marks, whose reserved ids follow
    the tokenizer's own vocabulary; no text can produce them. The loss covers the
    texts of ``trained_role``.
    """

    tokenizer_path: str
    trained_role: str = "assistant"
    tokenizer: Tokenizer = field(init=False, repr=False)

    def __post_init__(self):
        self.tokenizer = Tokenizer.from_file(self.tokenizer_path)
        self.tokenizer.encode_special_tokens = True
        self.turn, self.content, self.end = (self.tokenizer.get_vocab_size() + i for i in range(3))

    def assemble(self, turns: list[tuple[str, str]]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids and loss mask of the turns, each a role and a text."""
        segments = [escape(s) for turn in turns for s in turn]
        encoded = [e.ids for e in self.tokenizer.encode_batch(segments, add_special_tokens=False)]
        ids: list[int] = []
        edges = []
        for (role, _), role_ids, text_ids in zip(turns, encoded[::2], encoded[1::2]):
            ids += [self.turn, *role_ids, self.content]
            if role == self.trained_role:
                edges.append((len(ids), len(ids) + len(text_ids)))
            ids += [*text_ids, self.end]
        # The mask is the running sum of +1 where a trained text begins and -1 where it ends.
        steps = np.zeros(len(ids) + 1, dtype=np.int8)
        for begin, end in edges:
            steps[begin] += 1
            steps[end] -= 1
        return np.array(ids, dtype=np.int32), np.cumsum(steps[:-1], dtype=np.int8).astype(bool)

    def decode(self, ids: np.ndarray) -> str:
        """The formatted text, marks and escapes included."""
        marks = {self.turn: TURN, self.content: CONTENT, self.end: END}
        cuts = np.flatnonzero(ids >= self.turn).tolist()
        parts, at = [], 0
        for cut in [*cuts, len(ids)]:
            parts.append(self.tokenizer.decode(ids[at:cut].tolist(), skip_special_tokens=False))
            if cut < len(ids):
                parts.append(marks[int(ids[cut])])
            at = cut + 1
        return "".join(parts)

    def read_turns(self, ids: np.ndarray) -> list[tuple[str, str]]:
        """The roles and texts that :meth:`assemble` was given."""
        formatted = self.decode(ids)
        pieces = re.split("|".join(map(re.escape, (TURN, CONTENT, END))), formatted)
        return [(unescape(role), unescape(text)) for role, text in zip(pieces[1::3], pieces[2::3])]

    def read_trained(self, ids: np.ndarray, mask: np.ndarray) -> str:
        """All text under the loss mask, without escapes."""
        edges = np.flatnonzero(np.diff(np.concatenate([[0], mask.astype(np.int8), [0]])))
        spans = zip(edges[::2], edges[1::2])
        return "".join(unescape(self.tokenizer.decode(ids[a:b].tolist(), skip_special_tokens=False)) for a, b in spans)


def format_conversations(turns: DataFrame, tokenizer_path: str) -> DataFrame:
    """One row per conversation: ``conv_id``, ``token_ids`` (array<int>) and ``loss_mask`` (array<boolean>).

    ``turns`` has ``conv_id, turn, role, text``; other columns are ignored.
    Turns stand in the order of ``turn``, a null first; rows that share a turn
    stand by role and text, and repeated rows all stay. A null role or text
    is an empty one. Rows without ``conv_id`` form one conversation. No rows
    give no conversations.
    """

    def assemble(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        template = ChatTemplate(tokenizer_path)
        for batch in batches:
            pairs = (template.assemble(list(zip(*t))) for t in zip(batch["roles"], batch["texts"]))
            ids, masks = zip(*pairs) if len(batch) else ((), ())
            yield pd.DataFrame({"conv_id": batch["conv_id"], "token_ids": list(ids), "loss_mask": list(masks)})

    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("t"))
    return ordered.select("conv_id", F.col("t.role").alias("roles"), F.col("t.text").alias("texts")).mapInPandas(
        assemble, "conv_id bigint, token_ids array<int>, loss_mask array<boolean>"
    )
