r"""Chat formatting: conversations as token ids with a loss mask.

A turn is written `<|turn|>role<|text|>content<|end|>`. The three marks are ids of
their own beyond the vocabulary; roles and contents are encoded separately, as
ordinary text, so no content can produce a mark. Control strings inside texts (the
marks themselves and those of other common chat templates) are escaped too, for
readers that work on the formatted text: a tilde after the first character, and one
more for every tilde that already stands there, so that unescaping restores the text.

The loss mask covers what the assistant says and the mark that ends it. It is the
running sum of +1 where such a span begins and -1 after its end.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.tokenizer import WordTokenizer, read_ranks, tokenizer

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
MARKS = [TURN, TEXT, END]

#: Control strings of this and other chat templates.
CONTROL = re.compile(
    r"([<\[])(~*)(\|(?:turn|text|end|im_start|im_end|im_sep|endoftext|system|user|assistant|begin_of_text"
    r"|start_header_id|end_header_id|eot_id)\|>|/?s>|/?INST\]|(?:start|end)_of_turn>|</?SYS>>)")
ESCAPED = re.compile(CONTROL.pattern.replace("(~*)", "~(~*)"))


def escape(text: str) -> str:
    return CONTROL.sub(r"\1~\2\3", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1\2\3", text)


def assemble(turns: list[tuple[bytes, bytes, bool]], marks: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and loss mask of turns given as (role ids, content ids, learn); `marks` is the first reserved id."""
    parts, edges, at = [], [], 0
    turn, text, end = ([marks + k] for k in range(len(MARKS)))
    for role, content, learn in turns:
        role, content = np.frombuffer(role, "<i4"), np.frombuffer(content, "<i4")
        parts += [turn, role, text, content, end]
        begin = at + 2 + len(role)
        at = begin + len(content) + 1
        if learn:
            edges += [(begin, 1), (at, -1)]
    steps = np.zeros(at + 1, np.int8)
    for where, step in edges:
        steps[where] += step
    return np.concatenate(parts).astype(np.int32), np.cumsum(steps[:-1], dtype=np.int8)


def read_back(ids: np.ndarray, mask: np.ndarray, words: WordTokenizer) -> tuple[list[tuple[str, str]], str, str]:
    """From ids and mask alone: the turns as (role, text), the text under the mask, and the formatted text."""
    marks = np.flatnonzero(ids >= words.size)
    turns, learned, shown = [], [], []
    for turn, text, end in marks.reshape(-1, 3):
        role, content = words.decode(ids[turn + 1:text]), words.decode(ids[text + 1:end])
        turns.append((unescape(role), unescape(content)))
        shown += [TURN, role, TEXT, content, END]
        under = ids[text + 1:end][mask[text + 1:end] == 1]
        if len(under):
            learned.append(unescape(words.decode(under)))
    return turns, "".join(learned), "".join(shown)


def format_conversations(conversations: DataFrame, ranks: bytes, learn_role: str = "assistant") -> DataFrame:
    """One row per conv_id: n_turns, input_ids and loss_mask.

    Rows are ordered by turn, null first, then by role and text; null roles and texts
    count as empty, repeated rows are turns of their own, rows with a null conv_id form
    one conversation, and other columns are ignored. Texts are encoded before the rows
    of a conversation meet, so the long work is spread however long one conversation is.
    """

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = tokenizer(ranks)
        for rows in batches:
            for c in ("role", "text"):
                rows[f"{c}_ids"] = [words.encode(escape(t or "")).tobytes() for t in rows[c]]
            yield rows.drop(columns=["text"])

    def splice(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        size = tokenizer(ranks).size
        for rows in batches:
            made = [assemble([(t["role_ids"], t["text_ids"], t["role"] == learn_role) for t in turns], size)
                    for turns in rows["turns"]]
            yield pd.DataFrame({"conv_id": rows["conv_id"], "n_turns": [len(t) for t in rows["turns"]],
                                "input_ids": [ids for ids, _ in made], "loss_mask": [mask for _, mask in made]})

    conv_type = conversations.schema["conv_id"].dataType.simpleString()
    turn_type = conversations.schema["turn"].dataType.simpleString()
    rows = conversations.select("conv_id", "turn", F.col("role").cast("string"), F.col("text").cast("string"))
    encoded = rows.mapInPandas(
        encode, f"conv_id {conv_type}, turn {turn_type}, role string, role_ids binary, text_ids binary")
    turns = encoded.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("turn", "role", "text_ids", "role_ids"))).alias("turns"))
    return turns.mapInPandas(
        splice, f"conv_id {conv_type}, n_turns long, input_ids array<int>, loss_mask array<tinyint>")


def conversation_digests(conversations: DataFrame, ranks: bytes | None = None) -> DataFrame:
    """Format every conversation and report what its ids and mask read back as.

    turns_sha256 covers role, newline, text and newline of each turn; loss_chars and
    loss_sha256 the unescaped text under the loss mask; formatted_chars the text with
    marks and escapes. Two runs, or two tokenizers, can be compared by these columns.
    """
    ranks = ranks or read_ranks()

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = tokenizer(ranks)
        sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
        for rows in batches:
            out = []
            for conv, ids, mask in zip(rows["conv_id"], rows["input_ids"], rows["loss_mask"]):
                turns, learned, shown = read_back(np.asarray(ids), np.asarray(mask), words)
                out.append((conv, len(turns), sha("".join(f"{role}\n{text}\n" for role, text in turns)),
                            len(learned), sha(learned), len(shown), len(ids)))
            yield pd.DataFrame(out, columns=["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256",
                                             "formatted_chars", "n_ids"])

    conv_type = conversations.schema["conv_id"].dataType.simpleString()
    return format_conversations(conversations, ranks).mapInPandas(
        digest, f"conv_id {conv_type}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
                "formatted_chars long, n_ids long")
