"""Repairing the turn structure of conversations.

A sound conversation is an optional system turn followed by user and assistant
turns in alternation, the last one by the assistant. The cheapest edits that
make a conversation sound are found by a Viterbi walk over its turns: for every
state that the repaired part can be in, one cheapest path survives. The paths
form a tree. As soon as all survivors share an ancestor, the edits up to it
are certain; they are passed on and forgotten, so a conversation of any length
is repaired as a stream and only turns whose repair is still open are held.
Where many turns of one role follow each other, that can be all of them: which
one goes may depend on their number.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake.llm.batches import map_rows

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 1, 2, 5, 5
BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
SPACE = " \t\n\v\f\r"

#: States of the repaired part: nothing yet, only a system turn, the user spoke last, the assistant spoke last.
START, SYSTEM, USER, ASSISTANT = range(4)
#: Where a role's initial leads from each state.
NEXT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (ASSISTANT, "u"): USER, (USER, "a"): ASSISTANT}
ROLE = {"u": "user", "a": "assistant"}
#: (a, b): what it costs at most to continue from state a instead of from state b.
STAND_IN = {(ASSISTANT, START): 2, (USER, START): 7, (ASSISTANT, SYSTEM): 0, (START, SYSTEM): 0, (USER, SYSTEM): 5,
            (ASSISTANT, USER): 5, (START, USER): 5, (SYSTEM, USER): 5, (START, ASSISTANT): 0, (USER, ASSISTANT): 5}


def _due(state: int) -> str:
    """The initial of the only role that an inserted or changed turn can have in `state`."""
    return "a" if state == USER else "u"


@cache
def _steps(initial: str, fault: str | None) -> list[tuple[int, int, int, tuple[tuple[str, str | None], ...]]]:
    """All ways past a turn: (state before, state after, cost, ((edit, new role), ...)).

    An insertion goes right before a turn that stays; elsewhere it would come later in the order of audits.
    Two insertions in a row lead nowhere that costs less.
    """
    found = [(s, s, DELETE_COST, ((DELETE, None),)) for s in range(4)]
    if fault in (BLANK, DUPLICATE):
        return found
    extra = TRUNCATED_COST if fault == TRUNCATED else 0
    for before in range(4):
        added = _due(before)
        for state, cost, edits in ((before, extra, ()), (NEXT[before, added], extra + INSERT_COST, ((INSERT, ROLE[added]),))):
            if (state, initial) in NEXT:
                found.append((before, NEXT[state, initial], cost, (*edits, (KEEP, None))))
            due = _due(state)
            found.append((before, NEXT[state, due], cost + REROLE_COST, (*edits, (REROLE, ROLE[due]))))
    return found


class _Edit:
    """A node of the tree of survivors: one edit. `uses` holds the later edits and survivors that need it."""

    __slots__ = ("parent", "edit", "role", "turn", "uses")

    def __init__(self, parent: _Edit | None, edit: str, role: str | None, turn: tuple | None):
        self.parent, self.edit, self.role, self.turn, self.uses = parent, edit, role, turn, []
        if parent:
            parent.uses.append(self)

    def release(self) -> None:
        """Forgets the branch that ends here, up to where others use it."""
        node = self
        while not node.uses and node.parent:
            node.parent.uses.remove(node)
            node = node.parent


class Repair:
    """The cheapest repair of one conversation, fed turn by turn."""

    def __init__(self) -> None:
        self.root = _Edit(None, "", None, None)
        #: state -> (cost, rank, last edit); of two paths the one with the lower rank has the lesser audit.
        self.survivors = {START: (0, 0, self.root)}

    def add(self, initial: str, fault: str | None, turn: tuple) -> Iterator[_Edit]:
        """Takes the next turn and yields the edits that have become certain.

        Equally cheap paths are compared by their whole undecided audits. No path is the beginning of another,
        so their order is settled where they part, and a rank per survivor stands for that comparison.
        """
        best: dict[int, tuple] = {}
        for before, after, cost, edits in _steps(initial, fault):
            if before in self.survivors:
                paid, rank, node = self.survivors[before]
                found = (paid + cost, rank, "".join(e for e, _ in edits), edits, node)
                if after not in best or found[:3] < best[after][:3]:
                    best[after] = found
        live = {s: b for s, b in best.items() if not any(
            o in best and best[o][0] + gap < b[0] for (o, state), gap in STAND_IN.items() if state == s)}
        order = sorted(live, key=lambda s: live[s][1:3])
        old = [node for _, _, node in self.survivors.values()]
        self.survivors = {}
        for rank, state in enumerate(order):
            cost, _, _, edits, node = live[state]
            for edit, role in edits:
                node = _Edit(node, edit, role, None if edit == INSERT else turn)
            self.survivors[state] = (cost, rank, node)
        for node in old:
            node.release()
        return self._certain()

    def _certain(self) -> Iterator[_Edit]:
        while len(self.root.uses) == 1:
            self.root = self.root.uses[0]
            self.root.parent = None
            yield self.root

    def finish(self) -> Iterator[_Edit]:
        """Ends the conversation and yields the remaining edits."""
        ends = []
        for state, (cost, rank, node) in self.survivors.items():
            if state in (START, ASSISTANT):
                ends.append((cost, rank, False, node))
            elif state == USER:
                ends.append((cost + INSERT_COST, rank, True, node))
        _, _, inserted, node = min(ends, key=lambda e: e[:2])
        path = []
        while node is not self.root:
            path.append(node)
            node = node.parent
        yield from reversed(path)
        if inserted:
            yield _Edit(None, INSERT, ROLE["a"], None)


def fault_of(text: str, repeated: bool) -> str | None:
    """The first fault of a turn, if any."""
    end = text.rstrip(SPACE)
    return BLANK if not end else DUPLICATE if repeated else None if end[-1] in ".!?" else TRUNCATED


def repair_turns(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                 text_col: str = "text") -> DataFrame:
    """Every turn with what the repair does to it, and the inserted turns, in order per conversation.

    Columns: `conversation`, `turn`, `old_role` (both null for inserted turns), `fault` (blank, duplicate, truncated or
    null), `edit` (K keep, R change the role, D delete, I insert), and `role` and `text` as repaired (null if deleted).
    A conversation's turns come in order of turn (nulls first), then role and text. A turn is blank without a character
    other than ASCII white space, a duplicate if role and text were seen earlier in the conversation, and truncated if it
    doesn't end in a full stop, an exclamation or a question mark. Blank turns and duplicates must go. Keeping a turn is free,
    changing its role costs 1, deleting 2, inserting 5, and 5 more is due for a truncated turn that stays. Among equally
    cheap repairs the one with the least string of edits is taken. A null role or text counts as one space; turns
    without a conversation id form one conversation. An empty table gives an empty result; other columns are not read.

    Each conversation is read by one task as a stream, sorted on disk where it must be.
    """
    id_type, turn_type = turns.schema[id_col].dataType, turns.schema[turn_col].dataType
    rows = turns.select(F.col(id_col).alias("conversation"), F.col(turn_col).alias("turn"),
                        F.coalesce(F.col(role_col), F.lit(" ")).alias("role"), F.coalesce(F.col(text_col), F.lit(" ")).alias("text"))
    same = Window.partitionBy("conversation", "role", "text").orderBy(F.asc_nulls_first("turn"))
    ordered = (rows.repartition("conversation").withColumn("repeated", F.row_number().over(same) > 1)
               .sortWithinPartitions("conversation", F.asc_nulls_first("turn"), "role", "text"))
    schema = T.StructType([
        T.StructField("conversation", id_type), T.StructField("turn", turn_type), T.StructField("old_role", T.StringType()),
        T.StructField("fault", T.StringType()), T.StructField("edit", T.StringType()), T.StructField("role", T.StringType()),
        T.StructField("text", T.StringType())])

    def repaired(conversation: object, edit: _Edit) -> tuple:
        if edit.turn is None:
            return conversation, None, None, None, edit.edit, edit.role, ""
        turn, role, fault, text = edit.turn
        if edit.edit == DELETE:
            return conversation, turn, role, fault, DELETE, None, None
        return conversation, turn, role, fault, edit.edit, edit.role or role, text

    def edits(rows: Iterator[tuple]) -> Iterator[tuple]:
        repair = current = None
        for conversation, turn, role, text, repeated in rows:
            if repair is None or conversation != current:
                if repair:
                    yield from (repaired(current, e) for e in repair.finish())
                repair, current = Repair(), conversation
            fault = fault_of(text, repeated)
            yield from (repaired(current, e) for e in repair.add(role[:1], fault, (turn, role, fault, text)))
        if repair:
            yield from (repaired(current, e) for e in repair.finish())

    return map_rows(ordered, edits, schema)


def summarize_repairs(repaired: DataFrame) -> DataFrame:
    """One row per conversation from the direct output of `repair_turns`, whose order it relies on.

    Columns: `conversation`; `gaps`, the turn numbers missing between the first and the last; counts of `blank`, `duplicate`
    and `truncated` turns; `illegal`, the neighbouring turns whose roles may not follow each other; `cost`; `audit`, the
    edits as one string; `repaired_sha256` of the repaired turns as role:text lines.
    """
    schema = T.StructType([T.StructField("conversation", repaired.schema["conversation"].dataType)]
                          + [T.StructField(c, T.LongType()) for c in ("gaps", BLANK, DUPLICATE, TRUNCATED, "illegal", "cost")]
                          + [T.StructField("audit", T.StringType()), T.StructField("repaired_sha256", T.StringType())])

    def summaries(rows: Iterator[tuple]) -> Iterator[tuple]:
        current = summary = None
        for conversation, *edit in rows:
            if summary is None or conversation != current:
                if summary:
                    yield current, *summary.values()
                current, summary = conversation, _Summary()
            summary.add(*edit)
        if summary:
            yield current, *summary.values()

    return map_rows(repaired, summaries, schema)


class _Summary:
    """Running figures of one repaired conversation."""

    COSTS = {KEEP: 0, REROLE: REROLE_COST, DELETE: DELETE_COST, INSERT: INSERT_COST}

    def __init__(self) -> None:
        self.first = self.last = self.before = None
        self.distinct = self.illegal = self.cost = 0
        self.faults = {BLANK: 0, DUPLICATE: 0, TRUNCATED: 0}
        self.audit, self.digest, self.lines = bytearray(), hashlib.sha256(), 0

    def add(self, turn: int | None, old_role: str | None, fault: str | None, edit: str, role: str | None, text: str | None) -> None:
        self.audit += edit.encode()
        self.cost += self.COSTS[edit]
        if edit != DELETE:
            self.cost += TRUNCATED_COST if fault == TRUNCATED else 0
            self.digest.update((("\n" if self.lines else "") + f"{role}:{text}").encode("utf-8", "surrogatepass"))
            self.lines += 1
        if edit == INSERT:
            return
        if fault:
            self.faults[fault] += 1
        if turn is not None and turn != self.last:
            self.first, self.last, self.distinct = turn if self.first is None else self.first, turn, self.distinct + 1
        if self.before is not None and self.before + old_role[:1] not in ("su", "ua", "au"):
            self.illegal += 1
        self.before = old_role[:1]

    def values(self) -> tuple:
        gaps = self.last - self.first + 1 - self.distinct if self.distinct else 0
        return (gaps, *self.faults.values(), self.illegal, self.cost, self.audit.decode(), self.digest.hexdigest())
