"""Chat conversations as training texts, with shared first turns written once.

Conversations that begin alike form a prefix tree. Its turns are written depth first into one text, so
a shared turn stands there once. Each turn has the position ids that it would have in its own
conversation, and the intervals of the text that it may attend to: itself and its ancestors. Trees of
more than a bounded number of conversations are split between neighbours in an order that keeps shared
turns together, so only the turns above a split are written again.

A turn reads `<|turn|>role<|text|>text<|end|>`. Inside roles and texts, a backslash precedes each
backslash and the bar of each `<|`, so no text can imitate a mark.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.llm.corpus import stored

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
#: Role whose texts a model learns to write.
LEARNED_ROLE = "assistant"
#: Conversations of one tree.
TREE_CONVERSATIONS = 256

_SPAN = "array<struct<start: long, end: long>>"
TREE = f"""text string, turns array<struct<start: long, end: long, position: long, visible: {_SPAN}>>, learned {_SPAN},
    conversations array<struct<conv_id: long, last_turn: long>>"""
_ESCAPED = re.compile(r"\\(.)", re.DOTALL)
_TURNS = re.compile(re.escape(TURN) + "(.*?)" + re.escape(TEXT) + "(.*?)" + re.escape(END), re.DOTALL)


def escaped(text: str) -> str:
    return text.replace("\\", "\\\\").replace("<|", "<\\|")


def unescaped(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def written_tree(conversations: list[tuple[int | None, list[tuple[str, str]]]]) -> dict:
    """One tree, or several that share nothing. Sorted by their turns, conversations come depth first:
    each continues on the path of the one before it, from the last turn that they share."""
    text, length = [], 0
    turns, learned, ends = [], [], []
    path: list[tuple[tuple[str, str], int]] = []
    for conv_id, own in sorted(conversations, key=lambda c: (c[1], c[0] is None, c[0] or 0)):
        shared = 0
        while shared < min(len(path), len(own)) and path[shared][0] == own[shared]:
            shared += 1
        del path[shared:]
        for role, content in own[shared:]:
            head, body = f"{TURN}{escaped(role)}{TEXT}", escaped(content)
            start, end = length, length + len(head) + len(body) + len(END)
            before = turns[path[-1][1]] if path else {"position": 0, "start": 0, "end": 0, "visible": []}
            visible = [dict(x) for x in before["visible"]]
            if visible and visible[-1]["end"] == start:
                visible[-1]["end"] = end
            else:
                visible.append({"start": start, "end": end})
            turns.append({"start": start, "end": end, "visible": visible,
                          "position": before["position"] + before["end"] - before["start"]})
            if role == LEARNED_ROLE:
                learned.append({"start": start + len(head), "end": start + len(head) + len(body)})
            path.append(((role, content), len(turns) - 1))
            text.append(head + body + END)
            length = end
        ends.append({"conv_id": conv_id, "last_turn": path[-1][1]})
    return {"text": "".join(text), "turns": turns, "learned": learned, "conversations": ends}


def _write(size: int):
    """Writes a tree for each run of rows with the same root, or several of at most `size` conversations."""

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tree, root = [], None
        for batch in batches:
            rows = []
            for conv_id, turns, own in zip(batch["conv_id"], batch["turns"], batch["root"]):
                if tree and (own != root or len(tree) == size):
                    rows.append(written_tree(tree))
                    tree = []
                root = own
                tree.append((None if pd.isna(conv_id) else int(conv_id), [(t["role"], t["text"]) for t in turns]))
            if rows:
                yield pd.DataFrame(rows)
        if tree:
            yield pd.DataFrame([written_tree(tree)])

    return write


def format_conversations(turns: DataFrame) -> DataFrame:
    """A row for each tree of `turns` (`conv_id`, `turn`, `role`, `text`): its `text`, its `turns` (place
    in the text, `position` of the first character, `visible` intervals), the `learned` intervals, which
    hold the assistant's texts, and the `conversations` with the turn that each ends with.

    A null role or text counts as empty. Rows are in order of turn, then role and text; a null turn comes
    first, repeated rows are turns of their own, and rows with a null conv_id are one conversation. A
    conversation must fit into memory. Other columns are ignored; an empty table has no trees.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    whole = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    path = F.transform("turns", lambda t: F.xxhash64(t["role"], t["text"]))
    whole = stored(whole.withColumn("path", path).withColumn("root", F.col("path")[0]), "conversations")
    # At most one row for each TREE_CONVERSATIONS conversations.
    large = stored(whole.groupBy("root").agg(F.count("*").alias("n")).filter(F.col("n") > TREE_CONVERSATIONS), "large")
    # Conversations that begin alike are neighbours in the order of their paths. Only large trees may lie in
    # several partitions; conv_id parts those of equal conversations.
    split = F.col("n").isNotNull()
    rows = whole.join(F.broadcast(large), "root", "left").repartitionByRange(
        "root", F.when(split, F.col("path")), F.when(split, F.col("conv_id"))).sortWithinPartitions("path", "conv_id")
    # As text, since a null would turn the ids of a batch into floating-point numbers.
    return rows.select(F.col("conv_id").cast("string"), "turns", "root").mapInPandas(_write(TREE_CONVERSATIONS), TREE)


def read_conversation(tree, last_turn: int) -> tuple[str, list[tuple[str, str]], str]:
    """Text, turns (role, text) and learned text of the conversation that ends with a turn of a tree."""
    visible, learned = tree.turns[last_turn]["visible"], tree.learned
    text = "".join(tree.text[x["start"]:x["end"]] for x in visible)
    own = []
    for x in visible:
        i = bisect_left(learned, x["start"], key=lambda y: y["start"])
        while i < len(learned) and learned[i]["start"] < x["end"]:
            own.append(unescaped(tree.text[learned[i]["start"]:learned[i]["end"]]))
            i += 1
    return text, [(unescaped(a), unescaped(b)) for a, b in _TURNS.findall(text)], "".join(own)


def _digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for tree in batch.itertuples():
            for c in tree.conversations:
                text, turns, learned = read_conversation(tree, c["last_turn"])
                plain = "".join(f"{role}\n{content}\n" for role, content in turns)
                rows.append((c["conv_id"], len(turns), hashlib.sha256(plain.encode()).hexdigest(), len(learned),
                             hashlib.sha256(learned.encode()).hexdigest(), len(text)))
        yield pd.DataFrame(rows, columns=["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])


def conversation_digests(trees: DataFrame) -> DataFrame:
    """Lengths and checksums of every conversation, as read back from the written trees."""
    return trees.mapInPandas(_digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                                      "loss_sha256 string, formatted_chars long")
