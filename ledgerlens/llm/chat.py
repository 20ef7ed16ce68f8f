"""Repair the order of roles in conversations at the least cost, then render them.

A legal conversation may open with a system turn; after it, user and assistant
take turns, and the assistant has the last word.  Every recorded turn is given a
role, and a turn can be merged into the one before it or follow an inserted empty
turn.  Each change has a cost, and dynamic programming over the last role finds
the cheapest legal conversation.

The output has one row per recorded turn with its share of the rendered text, so
that a conversation of any length is spread over many rows and tasks.  A step of
the program is a matrix over roles, and matrices can be combined: each partition
first sums up its part of a conversation that goes on elsewhere, and those few
sums fix the role at every partition's edge.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.warehouse import shared_dir

ROLES = ("start", "system", "user", "assistant")
#: Names that other chat formats use for the roles.
ALIASES = {"human": "user", "prompter": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant", "ai": "assistant", "developer": "system"}
#: Costs of one change.  A missing or unknown role is cheap to replace.
MERGE, RELABEL, NAME, INSERT = 1.0, 3.0, 0.25, 2.0
OPEN, CLOSE = "<|im_start|>{}\n", "<|im_end|>\n"

_NEXT = {("start", "system"), ("start", "user"), ("system", "user"), ("user", "assistant"), ("assistant", "user")}
_FAR = 1e18


def _steps() -> tuple[np.ndarray, dict[tuple[int, int], tuple[str, ...]]]:
    """Cost of going from one last role to the next turn's role, and the empty turns inserted on the way."""
    cost, inserted = np.full((4, 4), _FAR), {}
    for a, x in enumerate(ROLES):
        for b, y in enumerate(ROLES):
            if (x, y) in _NEXT:
                cost[a, b] = 0
            elif x == y != "start":
                cost[a, b] = MERGE
            else:
                ways = [m for m in ROLES[2:] if (x, m) in _NEXT and (m, y) in _NEXT]
                if ways:
                    cost[a, b], inserted[a, b] = INSERT, (ways[0],)
    return cost, inserted


_STEP, _INSERTED = _steps()
#: Cost of ending after each role: a missing answer is added as an empty turn.
_END = np.array([0.0, 2 * INSERT, INSERT, 0.0])
_END_TURNS = {1: ("user", "assistant"), 2: ("assistant",)}


def _role(name: str | None) -> int:
    name = (name or "").strip().lower()
    name = ALIASES.get(name, name)
    return ROLES.index(name) if name in ROLES[1:] else 0


#: For a recorded role (0: unknown): the cost from each last role to each role that the turn may get.
_TURN = np.stack([_STEP + np.array([_FAR, *(NAME if r == 0 else RELABEL * (r != b) for b in (1, 2, 3))]) for r in range(4)])


def _combined(roles: list[int]) -> np.ndarray:
    """The least cost from each last role before the turns to each last role after them."""
    total = np.where(np.eye(4, dtype=bool), 0.0, _FAR)
    for r in roles:
        total = np.minimum((total[:, :, None] + _TURN[r][None]).min(axis=1), _FAR)
    return total


def cheapest_roles(roles: list[int], first: int = 0, last: int | None = None) -> list[int]:
    """The roles of the cheapest legal conversation that goes on after role ``first`` and, if given, ends with ``last``."""
    cost, came = np.where(np.arange(4) == first, 0.0, _FAR), []
    for r in roles:
        ways = cost[:, None] + _TURN[r]
        came.append(ways.argmin(axis=0))
        cost = ways.min(axis=0)
    at = int((cost + _END).argmin()) if last is None else last
    out = []
    for back in reversed(came):
        out.append(at)
        at = int(back[at])
    return out[::-1]


def _rendered(roles: list[int], texts: list[str], before: int, ends: bool) -> Iterator[tuple[str, str, str]]:
    """For each turn: its role, what was done to it, and its share of the conversation's text."""
    for i, (role, text) in enumerate(zip(roles, texts, strict=True)):
        added = _INSERTED.get((before, role), ())
        merged = before == role
        piece = "\n" if merged else (CLOSE if before else "") + "".join(OPEN.format(x) + CLOSE for x in added) + OPEN.format(ROLES[role])
        piece += text
        if ends and i == len(roles) - 1:
            extra = _END_TURNS.get(role, ())
            added += extra
            piece += CLOSE + "".join(OPEN.format(x) + CLOSE for x in extra)
        yield ROLES[role], "+".join([*["merge"] * merged, *["insert"] * bool(added)]), piece
        before = role


def _groups(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[object, pd.DataFrame]]:
    """Runs of rows with one conversation id, in order, across batches."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        ids = batch["conv"].to_numpy()
        cuts = [0, *(np.flatnonzero(ids[1:] != ids[:-1]) + 1), len(ids)]
        for a, b in zip(cuts, cuts[1:], strict=False):
            if a == b:
                continue
            if held and held[0]["conv"].iat[0] != ids[a]:
                yield held[0]["conv"].iat[0], pd.concat(held) if len(held) > 1 else held[0]
                held = []
            held.append(batch.iloc[a:b])
    if held:
        yield held[0]["conv"].iat[0], pd.concat(held) if len(held) > 1 else held[0]


def repair(turns: DataFrame, partitions: int | None = None) -> DataFrame:
    """Repair and render conversations given as ``conv_id``, ``turn``, ``role``, ``text``.

    Returns one row per recorded turn: ``conv_id``, ``turn``, ``position`` (from 1),
    ``recorded_role``, ``role``, ``change`` and ``rendered``.  A conversation's
    ``rendered`` pieces, joined in order of ``position``, are its text.  Repeated
    rows count once; turns without a number come first, and turns that share one
    stand in order of role and text.  NULL text is empty.  Turns without a
    conversation form one conversation.
    """
    spark = turns.sparkSession
    shared_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    named = turns.select(F.col("conv_id").cast("string").alias("conv"), "conv_id", "turn", "role", F.coalesce("text", F.lit("")).alias("text")).distinct()
    order = ["conv_id", "turn", "role", F.xxhash64("text")]
    rows = named.fillna("", ["conv"]).repartitionByRange(n, *order).sortWithinPartitions(*order, "text").withColumn("part", F.spark_partition_id()).checkpoint()

    def edges(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first = last = None
        for conv, group in _groups(batches):
            last = (conv, int(group["part"].iat[0]), len(group), group["role"])
            first = first or last
        for conv, part, size, roles in [first, last][: 1 + (first is not last)] if first else []:
            yield pd.DataFrame({"part": [part], "conv": [conv], "turns": [size], "cost": [_combined([_role(r) for r in roles]).ravel()]})

    # Two rows per partition at most.
    found = sorted(rows.select("part", "conv", "role").mapInPandas(edges, "part int, conv string, turns long, cost array<double>").collect())
    by_conv: dict[str, list] = {}
    for x in found:
        by_conv.setdefault(x["conv"], []).append(x)
    known: dict[tuple[int, str], tuple[int, int | None, int]] = {}
    for conv, parts in by_conv.items():
        if len(parts) < 2:
            continue
        cost, came = np.where(np.arange(4) == 0, 0.0, _FAR), []
        for x in parts:
            ways = cost[:, None] + np.array(x["cost"]).reshape(4, 4)
            came.append(ways.argmin(axis=0))
            cost = ways.min(axis=0)
        at, edge = int((cost + _END).argmin()), []
        for back in reversed(came):
            edge.append((int(back[at]), at))
            at = int(back[at])
        before = 0
        for x, (enter, leave), final in zip(parts, reversed(edge), [False] * (len(parts) - 1) + [True], strict=True):
            known[x["part"], conv] = (enter, leave, before if not final else -before - 1)
            before += x["turns"]

    def render(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for conv, group in _groups(batches):
            enter, leave, before = known.get((int(group["part"].iat[0]), conv), (0, None, -1))
            ends, before = before < 0, before if before >= 0 else -before - 1
            roles = cheapest_roles([_role(r) for r in group["role"]], enter, leave)
            out = pd.DataFrame(list(_rendered(roles, group["text"].tolist(), enter, ends)), columns=["role", "change", "rendered"])
            out.insert(0, "recorded_role", group["role"].to_numpy())
            out.insert(0, "position", np.arange(len(group)) + before + 1)
            out.insert(0, "turn", group["turn"].to_numpy())
            out.insert(0, "conv_id", group["conv_id"].to_numpy())
            yield out

    kinds = {k: turns.schema[k].dataType.simpleString() for k in ("conv_id", "turn")}
    done = rows.mapInPandas(render, f"conv_id {kinds['conv_id']}, turn {kinds['turn']}, position long, recorded_role string, role string, change string, rendered string")
    differs = ~F.lower(F.trim("recorded_role")).eqNullSafe(F.col("role"))
    return done.withColumn("change", F.concat_ws("+", F.when(differs, "relabel"), F.when(F.col("change") != "", F.col("change"))))


def conversation_texts(repaired: DataFrame) -> DataFrame:
    """``conv_id`` and whole ``text`` of repaired conversations that are known to be of ordinary length."""
    pieces = F.sort_array(F.collect_list(F.struct("position", "rendered")))
    return repaired.groupBy("conv_id").agg(F.concat_ws("", F.transform(pieces, lambda x: x["rendered"])).alias("text"))
