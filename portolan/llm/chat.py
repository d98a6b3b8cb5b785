"""Chat conversations as training texts of a bounded number of tokens.

A window is a run of whole turns.  The running sum of turn tokens decides
where a window ends; the next one repeats the system turn and a limited
stretch of history, and only assistant texts that no window has shown before
are targets of the loss.

Template: ``<|turn|>role`` newline ``text<|end|>`` newline for each turn.
Inside roles and texts a backslash is doubled and ``<|`` becomes ``<\\|``, so
a text can never pass for a control string and reads back unchanged.
"""

from __future__ import annotations

import hashlib
import re
from itertools import groupby

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END = "<|turn|>", "<|end|>\n"
#: A line break inside a role; no escaped text holds this string.
_BREAK = "<|break|>"
_TURN = re.compile(r"<\|turn\|>(.*?)\n(.*?)<\|end\|>\n", re.S)


def escape(text: str) -> str:
    """``text`` without control strings; see ``unescape``."""
    return text.replace("\\", "\\\\").replace("<|", "<\\|")


def unescape(text: str) -> str:
    """The text that ``escape`` was given."""
    return re.sub(r"\\(.)", r"\1", text, flags=re.S)


def _render(turns: list[tuple[str, str]], repeated: int) -> tuple[str, list[int], list[int]]:
    """The window's text, and where its loss spans start and end (in code points)."""
    out, at, starts, ends = [], 0, [], []
    for i, (role, text) in enumerate(turns):
        head = f"{START}{escape(role).replace(chr(10), _BREAK)}\n"
        body = escape(text)
        if role == "assistant" and i >= repeated:
            starts.append(at + len(head))
            ends.append(at + len(head) + len(body))
        out.append(head + body + END)
        at += len(out[-1])
    return "".join(out), starts, ends


def _windows(turns, budget: int, history: int):
    """Turns of one conversation as (turns, number repeated from earlier windows)."""
    system, held, used, repeated = None, [], 0, 0
    for role, text, tokens in turns:
        if system is None:
            system = (role, text, tokens) if role == "system" else ()
        if len(held) > repeated and used + tokens > budget:
            yield [t[:2] for t in held], repeated
            keep, room = [], min(history, budget - tokens - (system[2] if system else 0))
            for t in reversed(held[1:] if system else held):
                room -= t[2]
                if room < 0:
                    break
                keep.append(t)
            held = ([system] if system else []) + keep[::-1]
            repeated, used = len(held), sum(t[2] for t in held)
        held.append((role, text, tokens))
        used += tokens
    if held:
        yield [t[:2] for t in held], repeated


def _conversations(batches, columns: list[str]):
    """(conv_id, iterator of its rows) for rows sorted by conversation."""
    rows = (r for b in batches for r in zip(*(b[c] for c in ["_key", *columns]), strict=True))
    for key, group in groupby(rows, key=lambda r: r[0]):
        yield key, (r[1:] for r in group)


def _frame(rows: list[tuple], names: list[str]) -> pd.DataFrame:
    """``rows`` with conv_id as a nullable whole number, which a float could not hold exactly."""
    return pd.DataFrame(rows, columns=names).astype({"conv_id": "Int64"})


def format_windows(turns: DataFrame, budget: int = 1024, history: int = 128) -> DataFrame:
    """Windows of ``turns`` (conv_id, turn, role, text): conv_id, window, text, repeated, loss_start, loss_end.

    Tokens are counted as words.  A single turn beyond ``budget`` gets a
    window of its own, whole.  Null texts and roles are empty, rows without
    conv_id form one conversation, repeated rows are turns of their own, and
    turns of equal number are ordered by role and text.  Conversations are
    streamed turn by turn, so memory holds one window, however long they are.
    """
    def build(batches):
        rows = []
        for key, group in _conversations(batches, ["role", "text", "tokens"]):
            for n, (held, repeated) in enumerate(_windows(group, budget, history)):
                text, starts, ends = _render(held, repeated)
                rows.append((None if key == "" else int(key), n, text, repeated, starts, ends))
                if len(rows) >= 500:
                    yield _frame(rows, names)
                    rows = []
        yield _frame(rows, names)

    schema = "conv_id long, window long, text string, repeated int, loss_start array<long>, loss_end array<long>"
    names = ["conv_id", "window", "text", "repeated", "loss_start", "loss_end"]
    text = F.coalesce("text", F.lit(""))
    rows = turns.select(F.coalesce(F.col("conv_id").cast("string"), F.lit("")).alias("_key"), "turn",
                        F.coalesce("role", F.lit("")).alias("role"), text.alias("text"),
                        F.size(F.split(text, r"\s+")).alias("tokens"))
    return (rows.repartition("_key").sortWithinPartitions("_key", "turn", "role", "text")
            .mapInPandas(build, schema))


def summarize_windows(windows: DataFrame) -> DataFrame:
    """Read each conversation back from its windows.

    Per conv_id: n_turns and turns_sha256 over the turns in order (role,
    newline, text, newline), loss_chars and loss_sha256 over the texts under
    the loss mask, formatted_chars over all windows, and n_windows.
    """
    def read(batches):
        rows = []
        for key, group in _conversations(batches, ["text", "repeated", "loss_start", "loss_end"]):
            turns, loss = hashlib.sha256(), hashlib.sha256()
            n_turns = loss_chars = chars = count = 0
            for text, repeated, starts, ends in group:
                for role, said in _TURN.findall(text)[repeated:]:
                    turns.update(f"{unescape(role.replace(_BREAK, chr(10)))}\n{unescape(said)}\n".encode())
                    n_turns += 1
                for a, b in zip(starts, ends, strict=True):
                    said = unescape(text[a:b])
                    loss.update(said.encode())
                    loss_chars += len(said)
                chars += len(text)
                count += 1
            rows.append((None if key == "" else int(key), n_turns, turns.hexdigest(), loss_chars, loss.hexdigest(), chars, count))
            if len(rows) >= 5000:
                yield _frame(rows, names)
                rows = []
        yield _frame(rows, names)

    schema = ("conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string,"
              " formatted_chars long, n_windows long")
    names = [c.split()[0] for c in schema.split(", ")]
    return (windows.withColumn("_key", F.coalesce(F.col("conv_id").cast("string"), F.lit("")))
            .repartition("_key").sortWithinPartitions("_key", "window").mapInPandas(read, schema))


def format_conversations(turns: DataFrame) -> DataFrame:
    """Format ``turns`` and report, per conversation, what its windows hold."""
    return summarize_windows(format_windows(turns))
