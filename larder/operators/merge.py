"""Apply a change feed to a snapshot in seq order, exactly, at scale.

A change's fate depends on the table as the earlier changes left it: an
update or delete needs a current row equal to its before image, and an
insert or update must not land on a key another row holds. Changes on
different keys are independent except that an update can move a row from
one key to another, which links the two keys. So:

1. snapshot rows and changes are dealt by key as compressed columns, each
   once; a moving update is also announced at the key to which it moves;
2. each task passes on the rows whose key no change names, column by column,
   and replays the changes of keys that no moving update links to others;
3. rows and changes of linked keys are held back. Connected components of
   the links group the keys whose changes must be replayed together, and
   only these rows and changes are dealt again, by component, and replayed.

A component holds only the keys linked by moving updates (a handful in
practice), and a task keeps its changes and the rows of the keys they name.
A hash collision can only merge two components, which is still exact: the
state inside a component is kept per real key.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import groupby
from operator import itemgetter, or_

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from larder.functions import day
from larder.operators.blocks import blocks, dealt_blocks, group_of, read_block
from larder.operators.dealing import tasks_for
from larder.operators.joins import broadcast_if_small
from larder.session import work_dir
from larder.sources.tables import stored

# Reasons recorded with rejected changes, in the order in which they are tested.
MALFORMED = "malformed"  # op is not I, U or D, or an image that it needs is missing
NOT_NULL = "not_null"  # the after image holds a NULL
NOT_POSITIVE = "not_positive"  # the after image's amount is zero or negative
NOT_FOUND = "not_found"  # no current row equals the before image
DUPLICATE_KEY = "duplicate_key"  # another current row holds the after image's key

# A task reads its snapshot rows block by block and keeps its changes.
ROWS_PER_GROUP, CHANGES_PER_GROUP = 1_000_000, 150_000


@dataclass(frozen=True)
class MergeSpec:
    """How rows of one table are compared.

    ``key`` columns must be unique among current rows (dates compared as
    days); a row is identified by ``key + values``. ``fields`` lists every
    column of the image structs and ``date_fields`` those compared as days.
    ``positive`` columns may not be zero or negative in an after image.
    """
    key: tuple[str, ...]
    values: tuple[str, ...]
    output: tuple[str, ...]
    date_fields: tuple[str, ...] = ("shift_date",)
    positive: tuple[str, ...] = ()

    @property
    def columns(self) -> tuple[str, ...]:
        return self.key + self.values


PRODUCTION_MERGE = MergeSpec(key=("shift_date", "department", "recipe"), values=("amount",),
                             output=("shift_date", "department", "recipe", "amount"), positive=("amount",))
ASSIGNMENT_MERGE = MergeSpec(key=("employee", "shift_date"), values=("department",),
                             output=("employee", "shift_date", "department"))


def _image(struct: str, spec: MergeSpec, prefix: str) -> list:
    return [(day(f"{struct}.{c}") if c in spec.date_fields else F.col(f"{struct}.{c}")).alias(f"{prefix}{c}")
            for c in spec.columns]


def own_reason(spec: MergeSpec) -> F.Column:
    """Why a change is rejected whatever the table holds, or NULL."""
    op, before, after = F.col("op"), F.col("before").isNotNull(), F.col("after").isNotNull()
    complete = (op.isin("I", "U", "D") & (before | (op == "I")) & (after | (op == "D")))
    null = reduce(or_, [F.col(f"after.{c}").isNull() for c in spec.columns])
    low = reduce(or_, [F.col(f"after.{c}") <= 0 for c in spec.positive], F.lit(False))
    return (F.when(~F.coalesce(complete, F.lit(False)), MALFORMED).when(after & null, NOT_NULL)
            .when(after & low, NOT_POSITIVE))


def _key_hash(prefix: str, spec: MergeSpec) -> F.Column:
    return F.xxhash64(*[F.col(f"{prefix}{c}") for c in spec.key])


def connected_components(edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """node, comp: the smallest node of each node's component, for nodes of ``edges`` (u, v).

    Each round lowers every label to the smallest label among its neighbours,
    then jumps each node to its label's label (halving chains). Every node is
    its own neighbour too, so one aggregation yields a node's new label and its
    previous one, from which convergence is read. Labels are checkpointed every round.
    """
    links = edges.select("u", "v").where(F.col("u") != F.col("v"))
    both = links.select(F.explode(F.array(F.struct("u", "v"), F.struct(F.col("v").alias("u"), F.col("u").alias("v")),
                                          F.struct("u", F.col("u").alias("v")),
                                          F.struct(F.col("v").alias("u"), "v"))).alias("e"))
    both = both.select("e.u", "e.v").distinct().checkpoint()
    labels = both.groupBy(F.col("u").alias("node")).agg(F.min("v").alias("comp")).checkpoint()
    if labels.isEmpty():
        return labels
    for _ in range(max_rounds):
        lowered = (both.join(labels.select(F.col("node").alias("v"), "comp"), "v")
                   .groupBy(F.col("u").alias("node"))
                   .agg(F.min("comp").alias("comp"), F.min(F.when(F.col("u") == F.col("v"), F.col("comp"))).alias("_old")))
        jumped = (lowered.join(lowered.select(F.col("node").alias("comp"), F.col("comp").alias("_cc")), "comp")
                  .select("node", F.col("_cc").alias("comp"), "_old").checkpoint())
        labels = jumped.select("node", "comp")
        if jumped.where(F.col("comp") != F.col("_old")).isEmpty():
            return labels
    raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")


def _replay_schema(spec: MergeSpec, row_types: dict[str, T.DataType]) -> T.StructType:
    fields = [T.StructField("_kind", T.StringType()), T.StructField("seq", T.LongType()),
              T.StructField("reason", T.StringType())]
    fields += [T.StructField(c, row_types[c]) for c in spec.columns]
    return T.StructType(fields)


def _apply(state: dict[tuple, list], op: str, before: tuple, after: tuple, key_n: int) -> str | None:
    """Apply a change to ``state`` (the other values of the rows of each key), or return why it is rejected."""
    old, new = before[:key_n], after[:key_n]
    if op != "I" and before[key_n:] not in state.get(old, []):
        return NOT_FOUND
    if op != "D" and len(state.get(new, [])) > (op == "U" and old == new):
        return DUPLICATE_KEY
    if op != "I":
        state[old].remove(before[key_n:])
        if not state[old]:
            del state[old]
    if op != "D":
        state.setdefault(new, []).append(after[key_n:])
    return None


def _replayer(spec: MergeSpec, schema: pa.Schema):
    key_n = len(spec.key)
    cols = spec.columns

    def replay(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state: dict[tuple, list] = {}
        current = None
        out: list[tuple] = []

        def packed() -> pa.RecordBatch:
            columns = zip(*out) if out else [[]] * len(schema)
            return pa.RecordBatch.from_arrays([pa.array(list(c), f.type) for c, f in zip(columns, schema)], schema=schema)

        def flush():
            for key, values in state.items():
                for v in values:
                    out.append(("row", None, None) + key + v)
            state.clear()

        for batch in batches:
            # Python values keep integers exact beside NULLs.
            data = {c: batch.column(c).to_pylist() for c in batch.schema.names}
            for i in range(batch.num_rows):
                comp = data["_comp"][i]
                if comp != current:
                    flush()
                    current = comp
                a_row = tuple(data[f"a_{c}"][i] for c in cols)
                if data["_ord"][i] == 0:
                    state.setdefault(a_row[:key_n], []).append(a_row[key_n:])
                    continue
                op, seq, reason = data["op"][i], data["seq"][i], data["_reason"][i]
                b_row = tuple(data[f"b_{c}"][i] for c in cols)
                if reason is None:
                    reason = _apply(state, op, b_row, a_row, key_n)
                if reason is not None:
                    out.append(("rejected", seq, reason) + (b_row if data["_has_before"][i] else a_row))
            if len(out) >= 10000:
                yield packed()
                out = []
        flush()
        yield packed()

    return replay


def change_images(changes: DataFrame, spec: MergeSpec) -> DataFrame:
    """Changes flattened to their images (days as dates) with the key nodes ``_kb`` and ``_ka``."""
    ch = changes.select(
        "seq", "op", own_reason(spec).alias("_reason"),
        F.col("before").isNotNull().alias("_has_before"), F.col("after").isNotNull().alias("_has_after"),
        *_image("before", spec, "b_"), *_image("after", spec, "a_"))
    return (ch.withColumn("_kb", F.when(F.col("_has_before"), _key_hash("b_", spec)))
            .withColumn("_ka", F.when(F.col("_has_after"), _key_hash("a_", spec))))


def snapshot_rows(snapshot: DataFrame, spec: MergeSpec) -> DataFrame:
    """The snapshot's rows with days as dates and their key ``node``."""
    row = snapshot.select(*[(day(c) if c in spec.date_fields else F.col(c)).alias(c) for c in spec.columns])
    return row.withColumn("node", F.xxhash64(*[F.col(c) for c in spec.key]))


def replay_groups(rows: DataFrame, images: DataFrame, touched: DataFrame, spec: MergeSpec,
                  partitions: int, include_unkeyed: bool = True) -> DataFrame:
    """Replay the changes of the groups in ``touched`` over those groups' snapshot rows.

    ``rows`` are snapshot rows with ``node``; only those whose node is in
    ``touched`` (node, _comp) are replayed, as are only the changes whose key is.
    Returns ``_kind`` 'row' (rows of the replayed keys) and 'rejected' (seq, reason, and the row that
    the change names: its before image, or else its after image).
    """
    return replay_rows(rows.join(touched, "node", "inner"), grouped_changes(images, touched, include_unkeyed), spec, partitions)


def grouped_changes(images: DataFrame, touched: DataFrame, include_unkeyed: bool = True) -> DataFrame:
    """The changes whose key is in ``touched`` with their group ``_comp``, and those that name no key."""
    keyed = images.withColumn("node", F.coalesce("_kb", "_ka"))
    # A change naming no key at all cannot apply; it is replayed alone, to be rejected.
    unkeyed = (keyed.where(F.col("node").isNull() & include_unkeyed)
               .withColumn("_comp", F.xxhash64(F.lit("unkeyed"), "seq")))
    return (keyed.join(touched, "node", "inner").unionByName(unkeyed)
            .withColumn("_ord", F.lit(1)).drop("node", "_kb", "_ka"))


def replay_rows(rows: DataFrame, changes: DataFrame, spec: MergeSpec, partitions: int) -> DataFrame:
    """Replay changes over snapshot rows, both with the group ``_comp`` in which they meet."""
    row_types = {c: rows.schema[c].dataType for c in spec.columns}
    engaged = (rows.select("_comp", F.lit(0).alias("_ord"), F.lit(None).cast("long").alias("seq"),
                           F.lit(None).cast("string").alias("op"), F.lit(None).cast("string").alias("_reason"),
                           F.lit(False).alias("_has_before"), F.lit(True).alias("_has_after"),
                           *[F.lit(None).cast(row_types[c]).alias(f"b_{c}") for c in spec.columns],
                           *[F.col(c).alias(f"a_{c}") for c in spec.columns]))
    replay_in = engaged.unionByName(changes.select(*engaged.columns))
    schema = _replay_schema(spec, row_types)
    return (replay_in.repartition(partitions, "_comp").sortWithinPartitions("_comp", "_ord", "seq")
            .mapInArrow(_replayer(spec, to_arrow_schema(schema)), schema))


def _flat_changes(changes: DataFrame, spec: MergeSpec) -> DataFrame:
    """Changes with their images' fields as columns b_* and a_*, and a second row, ``_echo``, for each moving update.

    ``_from`` and ``_to`` are hashes of the keys between which an update moves a row, else NULL.
    """
    images = {"b_": "before", "a_": "after"}
    keys = [F.xxhash64(*_image(struct, spec, "")[:len(spec.key)]) for struct in images.values()]
    moves = (F.col("op") == "U") & F.col("_reason").isNull() & (keys[0] != keys[1])
    fields = [F.col(f"{struct}.{c}").alias(f"{p}{c}") for p, struct in images.items() for c in changes.schema[struct].dataType.names]
    return (changes.withColumn("_reason", own_reason(spec)).withColumn("_moves", F.coalesce(moves, F.lit(False)))
            .withColumn("_echo", F.explode(F.when(F.col("_moves"), F.array(F.lit(False), F.lit(True))).otherwise(F.array(F.lit(False)))))
            .select("seq", "op", "_reason", "_echo", *[F.when(F.col("_moves"), k).alias(n) for k, n in zip(keys, ("_from", "_to"))],
                    F.col("before").isNotNull().alias("_has_before"), F.col("after").isNotNull().alias("_has_after"), *fields,
                    *[c for c in changes.columns if c not in ("seq", "op", "before", "after")]))


def _home(prefix: str, spec: MergeSpec, groups: int) -> Column:
    """The group of a key, by its columns without the last: such rows often stand together and compress well."""
    return group_of(groups, *[day(f"{prefix}{c}") if c in spec.date_fields else F.col(f"{prefix}{c}") for c in spec.key[:-1]])


def _once_in_order(changes: pa.Table) -> pa.Table:
    """The changes by seq, without redelivered copies."""
    changes = changes.take(pc.sort_indices(changes["seq"], null_placement="at_start"))
    seqs = changes["seq"].to_pylist()
    return changes.take(pa.array([i for i, seq in enumerate(seqs) if not i or seq != seqs[i - 1]], pa.int64()))


def _block_merger(spec: MergeSpec, schema: pa.Schema):
    """Merges the blocks of each group: its changes (part 0), then its snapshot rows (part 1)."""
    key_n = len(spec.key)
    kinds = {c: schema.field(c).type for c in spec.columns}

    def batches_of(kind: str, rows: pa.Table) -> Iterator[pa.RecordBatch]:
        for batch in rows.to_batches(max_chunksize=1 << 16):
            n = batch.num_rows
            have = dict(zip(batch.schema.names, batch.columns)) | {"_kind": pa.array([kind] * n, pa.string())}
            yield pa.record_batch([have[f.name].cast(f.type) if f.name in have else pa.nulls(n, f.type) for f in schema], schema=schema)

    def images(changes: pa.Table, prefix: str) -> pa.Table:
        return pa.table({c: changes[f"{prefix}{c}"].cast(kinds[c], safe=False) for c in spec.columns})

    def tuples(rows: pa.Table) -> list[tuple]:
        return list(zip(*[c.to_pylist() for c in rows.columns]))

    def key_texts(rows: pa.Table) -> pa.ChunkedArray:
        """Each key as one text, to look up many at once."""
        return pc.binary_join_element_wise(*[rows[c].cast(pa.string()) for c in spec.key], "\x1f",
                                           null_handling="replace", null_replacement="\0")

    def with_change(changes: pa.Table, at: list[int], **columns: pa.Array) -> pa.Table:
        """Some of the changes, whole in one column, with the row that each names."""
        some = changes.take(pa.array(at, pa.int64())).combine_chunks()
        before, after = images(some, "b_"), images(some, "a_")
        named = {c: pc.if_else(some["_has_before"], before[c], after[c]) for c in spec.columns}
        fields = schema.field("_change").type
        change = pa.StructArray.from_arrays([pa.concat_arrays([pa.array([], f.type), *some[f.name].cast(f.type).chunks]) for f in fields],
                                            fields=list(fields))
        return pa.table({"seq": some["seq"], "_change": change, **named, **columns})

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packed = (row for batch in batches for row in zip(*[c.to_pylist() for c in batch.columns]))
        for _, group in groupby(packed, key=itemgetter(0)):
            state: dict[tuple, list] = {}
            changes = named = None
            for part, found in groupby(group, key=itemgetter(1)):
                if part == 0:
                    changes = pa.concat_tables([read_block(block) for *_, block in found])
                    named = pa.concat_arrays([a for p in ("b_", "a_") for a in key_texts(images(changes, p)).chunks])
                    continue
                for *_, block in found:
                    rows = read_block(block)
                    if named is not None:
                        engaged = pc.is_in(key_texts(rows), value_set=named)
                        for row in tuples(rows.filter(engaged).select(spec.columns)):
                            state.setdefault(row[:key_n], []).append(row[key_n:])
                        rows = rows.filter(pc.invert(engaged))
                    yield from batches_of("row", rows)
            if changes is not None:
                yield from replay(changes, state)

    def replay(changes: pa.Table, state: dict[tuple, list]) -> Iterator[pa.RecordBatch]:
        own, echoes = (_once_in_order(changes.filter(pc.equal(changes["_echo"], echo))) for echo in (False, True))
        before, after, echoed = tuples(images(own, "b_")), tuples(images(own, "a_")), tuples(images(echoes, "a_"))
        labels: dict[tuple, int] = {}  # of each linked key: the smallest hash among it and the keys it is linked to
        for rows, moves in ((before, own), (echoed, echoes)):
            for row, u, v in zip(rows, moves["_from"].to_pylist(), moves["_to"].to_pylist()):
                if u is not None:
                    labels[row[:key_n]] = min(labels.get(row[:key_n], u), u, v)

        rejected, reasons, held, held_labels = [], [], [], []
        for i, (op, reason, b, a) in enumerate(zip(own["op"].to_pylist(), own["_reason"].to_pylist(), before, after)):
            if reason is None:
                label = labels.get((a if op == "I" else b)[:key_n])
                if label is not None:
                    held.append(i)
                    held_labels.append(label)
                    continue
                reason = _apply(state, op, b, a, key_n)
            if reason is not None:
                rejected.append(i)
                reasons.append(reason)
        yield from batches_of("rejected", with_change(own, rejected, reason=pa.array(reasons, pa.string())))
        yield from batches_of("held_change", with_change(own, held, _label=pa.array(held_labels, pa.int64())))
        yield from batches_of("echo", pa.table({"seq": echoes["seq"], "_label": pa.array([labels[r[:key_n]] for r in echoed], pa.int64())}))
        for kind, linked in (("row", False), ("held_row", True)):
            rows = [(*key, *v, labels.get(key)) for key, values in state.items() if (key in labels) == linked for v in values]
            types = kinds | {"_label": pa.int64()}
            columns = list(zip(*rows)) or [()] * len(types)
            yield from batches_of(kind, pa.table({c: pa.array(list(v), t) for (c, t), v in zip(types.items(), columns)}))

    return merge


def _merged_groups(rows: DataFrame, changes: DataFrame, spec: MergeSpec, groups: int) -> DataFrame:
    """Snapshot rows and flat changes merged within each ``_group``; what linked keys hold back has a ``_label``."""
    change = T.StructType([f for f in changes.schema.fields if f.name not in ("seq", "_group")])
    kinds = {"_kind": T.StringType(), "seq": T.LongType(), "reason": T.StringType(), "_label": T.LongType(),
             **{c: rows.schema[c].dataType for c in spec.columns}, "_change": change}
    schema = T.StructType([T.StructField(c, kind) for c, kind in kinds.items()])
    packed = blocks(changes).unionByName(blocks(rows, part=1))
    return dealt_blocks(packed, groups).mapInArrow(_block_merger(spec, to_arrow_schema(schema)), schema)


def _linked_labels(merged: DataFrame) -> DataFrame:
    """_label, _comp: the labels that moving updates join to others, with the label that stands for all of them.

    Most links join two keys that no other update links, and these have the same label already.
    """
    ends = merged.where((F.col("_kind") == "echo") | F.col("_change._to").isNotNull()).where(F.col("_label").isNotNull())
    edges = ends.groupBy("seq").agg(F.min("_label").alias("u"), F.max("_label").alias("v")).where("u < v")
    return connected_components(edges).select(F.col("node").alias("_label"), "comp")


def merge_changes(snapshot: DataFrame, changes: DataFrame, spec: MergeSpec, partitions: int | None = None) -> DataFrame:
    """Replay ``changes`` (seq, op, before, after and others; copies of a seq count once) over ``snapshot``.

    Returns one DataFrame with ``_kind``: 'row' for rows of the final table (dates as days) and 'rejected' with the
    rejected change's columns, its reason and the row that it names. It reads stored rows, so it may be used more than once.
    """
    work_dir(snapshot.sparkSession)
    groups = partitions or max(tasks_for(snapshot, ROWS_PER_GROUP), tasks_for(changes, CHANGES_PER_GROUP))
    rows = snapshot.select(*[(day(c) if c in spec.date_fields else F.col(c)).alias(c) for c in spec.columns])
    own_home = F.when(F.col("_reason").isNotNull(), group_of(groups, "seq")).when(
        F.col("_echo") | (F.col("op") == "I"), _home("a_", spec, groups)).otherwise(_home("b_", spec, groups))
    merged = stored(_merged_groups(rows.withColumn("_group", _home("", spec, groups)),
                                   _flat_changes(changes, spec).withColumn("_group", own_home), spec, groups), "merged_rows")

    held = merged.where(F.col("_kind").isin("held_row", "held_change"))
    few = tasks_for(held, CHANGES_PER_GROUP)
    held = (held.join(broadcast_if_small(_linked_labels(merged)), "_label", "left")
            .withColumn("_group", group_of(few, F.coalesce("comp", "_label"))))
    held_rows = held.where(F.col("_kind") == "held_row").select(*spec.columns, "_group")
    no_links = {c: F.lit(None).cast("long") for c in ("_from", "_to")}
    held_changes = held.where(F.col("_kind") == "held_change").select("seq", "_change.*", "_group").withColumns(no_links)
    replayed = stored(_merged_groups(held_rows, held_changes, spec, few), "replayed_rows")

    def image(prefix: str, struct: str) -> Column:
        kind = changes.schema[struct].dataType
        fields = F.struct(*[F.col(f"_change.{prefix}{c}").alias(c) for c in kind.names])
        return F.when(F.col(f"_change._has_{struct}"), fields).alias(struct)

    others = [F.col(f"_change.{c}").alias(c) for c in changes.columns if c not in ("seq", "op", "before", "after")]
    final = [part.where(F.col("_kind").isin("row", "rejected")).select(
        "_kind", "seq", "reason", *spec.columns, F.col("_change.op").alias("op"), image("b_", "before"), image("a_", "after"), *others)
        for part in (merged, replayed)]
    return final[0].unionByName(final[1])
