"""Repair of conversations whose turns are missing, blank, repeated, cut off or in the wrong role.

A sound conversation is empty, or may open with the system and then alternates between user and
assistant, the assistant having the last word. The cheapest edits that lead there are found by
dynamic programming; of equally cheap ones the audit that sorts first is taken, found by ranking
audits of doubled lengths.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache, reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimrisk.session import ensure_checkpoint_dir

SPACE = " \t\n\x0b\x0c\r"
REROLE, DELETE, INSERT, CUT_OFF = 2, 3, 2, 1
#: Turns whose marks are gathered in one row first, and turns that are ranked together.
BLOCK, PIECE, RANKED = 4096, 4096, 1 << 16

#: What came last: nothing, the system, the user or the assistant. A sound conversation ends with
#: nothing or the assistant. Next must come the user, but after the user the assistant.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
_NEXT = (USER, USER, ASSISTANT, USER)
#: Letters of an edit list by edit and by who speaks then: as in audits, but they tell the roles of inserted and changed turns.
_STEPS = np.array([list(b"DDDD"), list(b"--ua"), list(b"KKKK"), list(b"--UA")], np.uint8)

Costs = tuple[int, ...]


@cache  # costs differ by a few units at most, so there are few cases
def best_edits(after: Costs | None, mark: int) -> tuple[Costs, int, tuple]:
    """One step of the dynamic program, from the last turn to the first.

    ``after`` are the costs of the following turns by what came last before them (None: there are
    none) and ``mark`` is the turn's. Returns the same costs with this turn, the amount they were
    lowered by, and the edits that reach them: (state, edit (0 to 3: delete,
    insert, keep, change the role), next state, 1 if it uses the turn).
    """
    options = []
    for s in range(4) if after is not None else ():
        options.append((DELETE + after[s], s, 0, s, 1))
        if not mark & 1:
            more, role = CUT_OFF * (mark >> 1 & 1), mark >> 2
            if role == _NEXT[s] or (role, s) == (SYSTEM, NOTHING):
                options.append((more + after[role], s, 2, role, 1))
            options.append((more + REROLE + after[_NEXT[s]], s, 3, _NEXT[s], 1))
    never = 1 << 30
    costs = [0, never, never, 0] if after is None else [min(o[0] for o in options if o[1] == s) for s in range(4)]
    for _ in range(3):  # more insertions in a row never pay
        costs = [min(c, INSERT + costs[_NEXT[s]]) for s, c in enumerate(costs)]
    options += [(INSERT + costs[_NEXT[s]], s, 1, _NEXT[s], 0) for s in range(4)]
    least = min(costs)
    return tuple(c - least for c in costs), least, tuple(sorted(o[1:] for o in options if o[0] == costs[o[1]]))


def least_paths(choices: list[np.ndarray], edits: list[tuple], states: list[int]) -> list[tuple[bytes, int]]:
    """The least edit list of each run of turns, and what comes last after it.

    ``choices`` names the ``edits`` of each turn. The nodes are all cheapest edits of all runs.
    They are ranked by their first letter, then by their first 2, 4, 8 ... letters, each time from
    the ranks of two halves; a node's pointer to the edit that many letters ahead doubles too. A
    run starts at its node of least rank, and the pointers give the nodes of its path.
    """
    flat, sizes = np.concatenate(choices), np.array([len(c) for c in choices])
    table = np.array([e for of in edits for e in of] or np.zeros((0, 4)), np.int64).reshape(-1, 4)
    count = np.array([len(e) for e in edits])
    first = np.cumsum(count) - count
    turn = np.repeat(np.arange(len(flat)), count[flat])
    within = np.arange(len(turn)) - np.repeat(np.cumsum(count[flat]) - count[flat], count[flat])
    state, letter, then, uses = table[first[flat][turn] + within].T
    run_of = np.repeat(np.arange(len(sizes)), sizes)
    stop = len(turn)  # one more node: the end of a run

    def least_at_each(rank: np.ndarray) -> np.ndarray:
        """The node of least rank at each turn and state."""
        place, found = 4 * turn + state, np.full(4 * len(flat) + 4, stop)
        order = np.lexsort((rank[:stop], place))[::-1]
        found[place[order]] = order
        return found

    # A run's last turn leads out of it.
    goes_on = np.append(run_of, -1)[turn + uses] == run_of[turn]
    rank = np.append(letter + 1, 0)
    ahead = np.append(np.where(goes_on, least_at_each(rank)[4 * (turn + uses) + then], stop), stop)
    pointers = [ahead]
    while (ahead != stop).any():
        rank = np.unique(rank * (rank.max() + 1) + rank[ahead], return_inverse=True)[1]
        ahead = ahead[ahead]
        pointers.append(ahead)

    starts = np.cumsum(sizes) - sizes
    node = least_at_each(rank)[4 * starts + np.array(states)]
    run, step = np.arange(len(starts)), np.zeros(len(starts), np.int64)
    run, step, node = (a[node != stop] for a in (run, step, node))
    for power in reversed(range(len(pointers))):
        far = pointers[power][node]
        on = far != stop
        run, step, node = (np.concatenate(p) for p in ((run, run[on]), (step, step[on] + (1 << power)), (node, far[on])))
    order = np.lexsort((step, run))
    run, node = run[order], node[order]
    steps, bounds = _STEPS[letter[node], then[node]], np.searchsorted(run, np.arange(len(starts) + 1))
    return [(steps[a:b].tobytes(), int(then[node[b - 1]]) if b > a else s) for a, b, s in zip(bounds[:-1], bounds[1:], states, strict=True)]


def edit_lists(marks: list[str]) -> list[tuple[int, str]]:
    """Cost and least edit list of conversations, given one hexadecimal mark for each of their turns."""
    known: dict[tuple, int] = {}
    costs, choices = [], []
    for of in marks:
        after, cost, edits = best_edits(None, 0)
        chosen = np.zeros(len(of) + 1, np.int32)
        chosen[-1] = known.setdefault(edits, len(known))
        for i in range(len(of) - 1, -1, -1):
            after, more, edits = best_edits(after, int(of[i], 16))
            cost += more
            chosen[i] = known.setdefault(edits, len(known))
        costs.append(cost + after[NOTHING])
        choices.append(chosen)
    edits, steps, states = list(known), [bytearray() for _ in marks], [NOTHING] * len(marks)

    def follow(runs: list[int], at: int) -> None:
        for i, (found, state) in zip(runs, least_paths([choices[i][at : at + PIECE] for i in runs], edits, [states[i] for i in runs]), strict=True):
            steps[i] += found
            states[i] = state

    # Long conversations go piece by piece, so that memory for ranks doesn't grow with them.
    for at in range(0, max(map(len, choices), default=0), PIECE):
        runs, size = [], 0
        for i, of in enumerate(choices):
            if len(of) > at:
                runs.append(i)
                size += min(PIECE, len(of) - at)
            if runs and size >= RANKED:
                follow(runs, at)
                runs, size = [], 0
        if runs:
            follow(runs, at)
    return [(cost, s.decode()) for cost, s in zip(costs, steps, strict=True)]


def _marked(turns: DataFrame) -> DataFrame:
    """Turns with their place in the conversation, their first fault and a mark for the edit search."""
    rows = turns.select("conv_id", "turn", *[F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text")])
    order = [F.asc_nulls_first("turn"), F.asc("role"), F.asc("text")]
    conversation = Window.partitionBy("conv_id").orderBy(*order)
    bare, initial = F.rtrim("text", F.lit(SPACE)), F.substring("role", 1, 1)
    rows = rows.select(
        "*",
        F.row_number().over(conversation).alias("place"),
        (~F.concat(F.lag(initial).over(conversation), initial).isin("su", "ua", "au")).alias("illegal"),
        (F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.lag("turn").over(conversation))).alias("new_turn"),
    )
    rows = rows.withColumn("again", F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("place")) > 1)
    fault = F.when(bare == "", "blank").when(F.col("again"), "duplicate").when(~F.right(bare, F.lit(1)).isin(*".!?"), "truncated")
    rows = rows.withColumn("fault", F.coalesce(fault, F.lit("")))
    role = reduce(lambda c, r: c.when(initial == r[1], r[0]), ((USER, "u"), (ASSISTANT, "a")), F.when(initial == "s", SYSTEM)).otherwise(0)
    mark = F.col("fault").isin("blank", "duplicate").cast("int") + 2 * (F.col("fault") == "truncated").cast("int") + 4 * role
    return rows.withColumn("mark", F.lower(F.hex(mark)))


def _in_order(value: str, by: str) -> Column:
    """Texts of a group joined in the order of ``by``."""
    return F.array_join(F.transform(F.sort_array(F.collect_list(F.struct(by, value))), lambda r: r[value]), "")


def _digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Hash repaired conversations as their turns pass by; each is led by the row with its edits."""
    conv, digest, steps, at, lines = None, None, "", 0, 0
    done: list[tuple] = []

    def say(line: str) -> None:
        nonlocal lines
        digest.update((("\n" if lines else "") + line).encode())
        lines += 1

    def insert() -> None:
        nonlocal at
        while at < len(steps) and steps[at] in "ua":
            say("user:" if steps[at] == "u" else "assistant:")
            at += 1

    for batch in batches:
        for conv_id, place, role, text, edits in batch.itertuples(index=False):
            if place == 0:
                if digest:
                    insert()
                    done.append((conv, digest.hexdigest()))
                conv, digest, steps, at, lines = conv_id, hashlib.sha256(), edits, 0, 0
                continue
            insert()
            if steps[at] != "D":
                say(f"{ {'K': role, 'U': 'user', 'A': 'assistant'}[steps[at]] }:{text}")
            at += 1
        yield pd.DataFrame(done, columns=["id", "repaired_sha256"])
        done = []
    if digest:
        insert()
        yield pd.DataFrame([(conv, digest.hexdigest())], columns=["id", "repaired_sha256"])


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Find the faults of each conversation and its cheapest repair.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; ``conversations`` may name more
    conversations by ``conv_id``, for those that have lost all turns. Returns one row for each:
    ``gaps`` (missing turn numbers), turns that are ``blank``, ``duplicate`` or else ``truncated``,
    ``illegal`` neighbours, the ``cost`` of the repair, its ``audit`` (D, I, K and R for deleted,
    inserted, kept and changed in role) and the SHA-256 of the repaired ``role:text`` lines.

    A null role or text is a space. Turns without a number come first, equal numbers go by role and
    text, and rows without a conversation form one. Repeated rows are duplicates. A conversation
    without turns has zeros, an empty audit and the hash of nothing; an empty table gives no rows.

    A hash takes its text in order, so each conversation passes through one task, but a turn at a
    time: what is gathered of it is a letter a turn, as in its audit.
    """
    ensure_checkpoint_dir(turns.sparkSession)
    rows = _marked(turns)
    counts = {f: F.sum((F.col("fault") == f).cast("long")).alias(f) for f in ("blank", "duplicate", "truncated")}
    blocks = rows.groupBy("conv_id", F.expr(f"place div {BLOCK}").alias("block")).agg(
        _in_order("mark", "place").alias("marks"),
        *counts.values(),
        F.sum(F.coalesce("illegal", F.lit(False)).cast("long")).alias("illegal"),
        F.sum(F.col("new_turn").cast("long")).alias("turns"),
        F.min("turn").alias("lowest"),
        F.max("turn").alias("highest"),
    )
    whole = blocks.groupBy("conv_id").agg(
        _in_order("marks", "block").alias("marks"),
        *[F.sum(c).alias(c) for c in (*counts, "illegal", "turns")],
        (F.max("highest").cast("long") - F.min("lowest") + 1).alias("span"),
    )

    @F.pandas_udf("cost long, steps string")
    def edits(marks: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(edit_lists(marks.tolist()), columns=["cost", "steps"])

    planned = whole.withColumn("edits", edits("marks")).checkpoint()
    name = F.col("conv_id").cast("string").alias("id")
    lead = planned.select(name, F.lit(0).alias("place"), F.lit("").alias("role"), F.lit("").alias("text"), "edits.steps")
    passing = lead.union(rows.select(name, "place", "role", "text", F.lit("")))
    passing = passing.repartition("id").sortWithinPartitions("id", "place")
    digests = passing.mapInPandas(_digests, "id string, repaired_sha256 string")
    found = planned.join(digests, F.col("conv_id").cast("string").eqNullSafe(F.col("id")))
    if conversations is not None:
        known = conversations.select(F.col("conv_id").alias("known")).distinct()
        found = known.join(found, F.col("known").eqNullSafe(F.col("conv_id")), "left").withColumn("conv_id", F.col("known"))
    numbers = {"gaps": F.col("span") - F.col("turns"), **{c: F.col(c) for c in (*counts, "illegal")}, "cost": F.col("edits.cost")}
    return found.select(
        "conv_id",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(n) for n, c in numbers.items()],
        F.coalesce(F.translate("edits.steps", "uaUA", "IIRR"), F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.lit(hashlib.sha256().hexdigest())).alias("repaired_sha256"),
    )
