"""Dimension maintenance from entity requests.

Type 2 (positions, employees): every change closes the open version and
opens a new one, so the history is kept. Requests are replayed per entity in
``(effective_date, request_id)`` order. Which request applies depends on the
entity's state at that point (a REACTIVATE only while inactive, a DEACTIVATE
only while active, same-day requests merge), so the replay is a small state
machine in Python. Rows are sorted by entity, and a task replays one entity
after another as they stream by, so an entity costs no data frame of its own.
Only entities that have requests go through it; all other versions pass through
untouched on the JVM side. The replay always starts from the initial versions plus the full
request log of the entity, so replays and back-dated requests are safe.

Type 1 (departments): attributes are overwritten in place; the result is
one row per department, computed with grouped last-value aggregates.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seatwise.functions import OPEN_END

ENTITY_SOURCE = "ENTITY_MGMT"
ONE_DAY = dt.timedelta(days=1)


@dataclass(frozen=True)
class Type2Spec:
    """How one Type 2 dimension is maintained from requests."""

    entity_type: str
    sk: str
    natural_key: str
    #: Attribute columns in output order, with their Spark types.
    attributes: tuple[tuple[str, str], ...]
    #: Attributes a request may change, with the parser of the field value.
    changeable: dict[str, str]
    #: Attribute defaults of a CREATE.
    create_defaults: dict[str, object]
    #: Attributes whose smallest combination is carried forward when an
    #: entity has several open versions.
    tie_break: tuple[str, ...]
    #: A CREATE attribute that defaults to the effective date.
    create_effective_attr: str | None = None
    start: str = "effective_start_date"
    end: str = "effective_end_date"

    @property
    def columns(self) -> list[str]:
        return [self.sk, self.natural_key] + [a for a, _ in self.attributes] + [
            self.start, self.end, "is_current", "source_system"
        ]

    def schema(self) -> T.StructType:
        types = {self.sk: "string", self.natural_key: "string", self.start: "date", self.end: "date",
                 "is_current": "boolean", "source_system": "string"}
        types.update(dict(self.attributes))
        return T.StructType([T.StructField(c, T._parse_datatype_string(types[c])) for c in self.columns])


POSITION_SPEC = Type2Spec(
    entity_type="POSITION",
    sk="position_sk",
    natural_key="position_id",
    attributes=(
        ("position_title", "string"), ("department_id", "string"), ("cost_center", "string"),
        ("budgeted_salary_band", "string"), ("is_manager_position", "boolean"), ("manager_sk", "string"),
    ),
    changeable={
        "position_title": "text", "department_id": "text", "cost_center": "text",
        "budgeted_salary_band": "text", "is_manager_position": "flag",
    },
    create_defaults={"position_title": "", "department_id": "", "cost_center": "", "budgeted_salary_band": "",
                     "is_manager_position": False, "manager_sk": None},
    tie_break=("position_title", "department_id", "cost_center"),
)

EMPLOYEE_SPEC = Type2Spec(
    entity_type="EMPLOYEE",
    sk="employee_sk",
    natural_key="employee_id",
    attributes=(("employee_name", "string"), ("employee_type", "string"), ("hire_date", "date"),
                ("termination_date", "date")),
    changeable={"employee_name": "text", "employee_type": "text", "hire_date": "date", "termination_date": "date"},
    create_defaults={"employee_name": "", "employee_type": "FULL-TIME", "termination_date": None},
    tie_break=("employee_name", "employee_type", "hire_date"),
    create_effective_attr="hire_date",
)


def _parse(kind: str, value):
    if kind == "text":
        return value
    if kind == "flag":
        return value is not None and value.lower() == "true"
    if kind == "date":
        if value is None or len(value) != 10:
            return None
        try:
            return dt.date.fromisoformat(value)
        except ValueError:
            return None
    raise ValueError(kind)


def _sk(key: str, day: dt.date) -> str:
    return hashlib.md5(f"{key}-{day.isoformat()}".encode()).hexdigest()


def _null_first(values):
    return tuple((v is not None, v) for v in values)


def replay_entity(spec: Type2Spec, key: str, versions: list[dict], requests: list[dict]) -> tuple[list[dict], dict[str, str]]:
    """Replay one entity's requests over its versions.

    ``requests`` carry ``request_id``, ``operation``, ``eff`` and ``fields``.
    Returns the versions afterwards and each request's outcome
    (``applied`` or ``no_change``).
    """
    attrs = [a for a, _ in spec.attributes]
    versions = [dict(v) for v in versions]
    outcome: dict[str, str] = {}
    known = bool(versions)
    starts = [v[spec.start] for v in versions if v[spec.start] is not None]
    first_start = min(starts) if starts else None
    open_rows = [v for v in versions if v["is_current"]]
    active = bool(open_rows)
    closed = [v for v in versions if not v["is_current"] and v[spec.end] is not None]
    last_closed_end = max((v[spec.end] for v in closed), default=None)
    if open_rows:
        carried = {a: min(open_rows, key=lambda v: _null_first(v[t] for t in spec.tie_break))[a] for a in attrs}
    elif closed:
        best = max(closed, key=lambda v: (v[spec.end], v[spec.start] or dt.date.min))
        latest = [v for v in closed if v[spec.end] == best[spec.end] and v[spec.start] == best[spec.start]]
        carried = {a: min(latest, key=lambda v: (v[spec.sk],) + _null_first(v[t] for t in spec.tie_break))[a] for a in attrs}
    else:
        carried = {}

    ordered = sorted(requests, key=lambda r: (r["eff"], r["request_id"] or ""))
    i = 0
    while i < len(ordered):
        day = ordered[i]["eff"]
        day_reqs = []
        while i < len(ordered) and ordered[i]["eff"] == day:
            day_reqs.append(ordered[i])
            i += 1
        opened = False
        deactivated = False
        new_attrs = dict(carried)
        for r in day_reqs:
            op, rid = r["operation"], r["request_id"]
            fields = r["fields"] or {}
            result = "no_change"
            if op == "CREATE":
                if not known:
                    known, active, opened = True, True, True
                    first_start = day
                    new_attrs = dict(spec.create_defaults)
                    if spec.create_effective_attr:
                        new_attrs[spec.create_effective_attr] = day
                    for f, kind in spec.changeable.items():
                        if f in fields:
                            new_attrs[f] = _parse(kind, fields[f])
                    for a in attrs:
                        new_attrs.setdefault(a, None)
                    result = "applied"
            elif not known:
                pass
            elif op == "UPDATE":
                if first_start is None or day > first_start:
                    for f, kind in spec.changeable.items():
                        if f in fields:
                            new_attrs[f] = _parse(kind, fields[f])
                    active, opened = True, True
                    result = "applied"
            elif op == "DEACTIVATE":
                open_starts = [v[spec.start] for v in open_rows if v[spec.start] is not None]
                not_before = max(open_starts) if open_starts and not opened else (day if opened else None)
                if active and (not_before is None or day >= not_before):
                    active, deactivated = False, True
                    last_closed_end = day
                    result = "applied"
            elif op == "REACTIVATE":
                if not active and last_closed_end is not None and day > last_closed_end:
                    active, opened = True, True
                    result = "applied"
            outcome[rid] = result if outcome.get(rid) != "applied" else "applied"
        if opened:
            for v in open_rows:
                v[spec.end] = day - ONE_DAY
                v["is_current"] = False
            new = {spec.sk: _sk(key, day), spec.natural_key: key, **{a: new_attrs.get(a) for a in attrs},
                   spec.start: day, spec.end: OPEN_END if active else day, "is_current": active,
                   "source_system": ENTITY_SOURCE}
            versions.append(new)
            open_rows = [new] if active else []
            carried = {a: new_attrs.get(a) for a in attrs}
            if not active:
                last_closed_end = day
        elif deactivated:
            for v in open_rows:
                v[spec.end] = day
                v["is_current"] = False
            open_rows = []
    return versions, outcome


#: Rows turned into Python objects, or returned, at once.
_BATCH_ROWS = 2000
_ARROW_TYPES = {"string": pa.string(), "date": pa.date32(), "boolean": pa.bool_()}


def _pieces(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    return (batch.slice(at, _BATCH_ROWS) for at in range(0, batch.num_rows, _BATCH_ROWS))


def _outcome_schema(spec: Type2Spec) -> T.StructType:
    base = spec.schema()
    return T.StructType(
        [T.StructField("_kind", T.StringType()), T.StructField("request_id", T.StringType()),
         T.StructField("outcome", T.StringType())] + list(base.fields)
    )


def touched_entity(spec: Type2Spec) -> Column:
    """The entity a folded request touches: a CREATE names its new id in the
    id field (trimmed), any other operation in ``entity_id``."""
    return F.when(F.col("operation") == "CREATE", F.trim(F.col("fields")[spec.natural_key])).otherwise(F.col("entity_id"))


def entity_requests_for(spec: Type2Spec, requests: DataFrame, operations: tuple[str, ...]) -> DataFrame:
    """Applicable requests of one entity type, keyed by the entity they touch.
    Requests need an effective date."""
    key = touched_entity(spec)
    return (
        requests.where((F.col("entity_type") == spec.entity_type) & F.col("effective_date").isNotNull()
                       & F.col("operation").isin(*operations))
        .select(key.alias("_key"), "request_id", "operation", F.col("effective_date").alias("eff"),
                F.to_json("fields").alias("fields_json"))
    )


def replay_type2(
    spec: Type2Spec,
    dim: DataFrame,
    requests: DataFrame,
    operations: tuple[str, ...] = ("CREATE", "UPDATE", "DEACTIVATE", "REACTIVATE"),
    held: list[DataFrame] | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Apply requests to a Type 2 dimension.

    ``requests`` are folded requests (``request_id, entity_type, operation,
    entity_id, effective_date, fields``) that are approved and valid.
    Returns ``(dimension after the change, outcome per request)``. What is kept
    in storage for them is added to ``held``, for a caller that runs on and on to
    release after writing both.
    """
    cols = spec.columns
    dim = dim.select(*cols)
    reqs = entity_requests_for(spec, requests, operations)
    keyed_reqs = reqs.where(F.col("_key").isNotNull() & (F.col("_key") != ""))
    touched = keyed_reqs.select(F.col("_key").alias(spec.natural_key)).distinct()
    # Both halves of the dimension come from one join; keep it so the
    # dimension is built once.
    marked = dim.join(touched.withColumn("_touched", F.lit(True)), spec.natural_key, "left").persist(StorageLevel.MEMORY_AND_DISK)
    untouched = marked.where(F.col("_touched").isNull()).select(*cols)
    touched_versions = marked.where("_touched")

    version_rows = touched_versions.select(
        F.col(spec.natural_key).alias("_key"), F.lit("v").alias("_kind"),
        *[F.lit(None).cast(t).alias(c) for c, t in [("request_id", "string"), ("operation", "string"), ("eff", "date"), ("fields_json", "string")]],
        *[F.col(c) for c in cols],
    )
    request_rows = keyed_reqs.select(
        "_key", F.lit("r").alias("_kind"), "request_id", "operation", "eff", "fields_json",
        *[F.lit(None).cast(f.dataType).alias(f.name) for f in spec.schema().fields],
    )
    out_schema = _outcome_schema(spec)
    arrow_schema = pa.schema([(f.name, _ARROW_TYPES[f.dataType.simpleString()]) for f in out_schema.fields])

    def replay(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows arrive entity by entity; many entities leave in one batch."""
        rows = (row for batch in batches for part in _pieces(batch) for row in part.to_pylist())
        out: list[dict] = []
        for key, group in groupby(rows, itemgetter("_key")):
            versions, requests_ = [], []
            for r in group:
                if r["_kind"] == "v":
                    versions.append({**{c: r[c] for c in cols}, "is_current": bool(r["is_current"])})
                else:
                    requests_.append({"request_id": r["request_id"], "operation": r["operation"], "eff": r["eff"],
                                      "fields": json.loads(r["fields_json"]) if r["fields_json"] else {}})
            new_versions, outcome = replay_entity(spec, key, versions, requests_)
            out += [{"_kind": "v", **v} for v in new_versions]
            out += [{"_kind": "o", "request_id": rid, "outcome": res} for rid, res in outcome.items()]
            if len(out) >= _BATCH_ROWS:
                yield pa.RecordBatch.from_pylist(out, arrow_schema)
                out = []
        yield pa.RecordBatch.from_pylist(out, arrow_schema)

    # Versions and outcomes both come from one replay; keep it so the
    # Python replay runs once.
    replayed = (
        version_rows.unionByName(request_rows).repartition("_key").sortWithinPartitions("_key").mapInArrow(replay, out_schema)
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    if held is not None:
        held += [marked, replayed]
    new_dim = untouched.unionByName(replayed.where(F.col("_kind") == "v").select(*cols))
    outcomes = replayed.where(F.col("_kind") == "o").select("request_id", "outcome").unionByName(
        reqs.where(F.col("_key").isNull() | (F.col("_key") == "")).select("request_id", F.lit("no_change").alias("outcome"))
    )
    return new_dim, outcomes


def latest_closed_versions(dim: DataFrame, spec: Type2Spec = POSITION_SPEC) -> DataFrame:
    """Per entity, its most recently closed version (greatest end, then
    greatest start, then smallest surrogate key). Conflicting initial
    versions share all three, so the smallest tie-break attributes (NULLs
    first) decide, as when the replay carries attributes forward."""
    w = Window.partitionBy(spec.natural_key).orderBy(
        F.col(spec.end).desc(), F.col(spec.start).desc(), F.col(spec.sk).asc(),
        *[F.col(c).asc_nulls_first() for c in spec.tie_break],
    )
    closed = dim.where(~F.col("is_current"))
    return closed.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


SCD1_FIELDS = ("department_name", "division", "cost_center_lead")


def _department_outcomes(requests: DataFrame, dim: DataFrame) -> DataFrame:
    """Whether each request changed its department: ``applied`` or ``no_change``.

    A request counts when it is ``_valid`` and sets a value that differs from
    the one before it: that of the department's last request naming the same
    column, else the initial one.
    """
    earlier = Window.partitionBy("department_id").orderBy("eff", "request_id").rowsBetween(Window.unboundedPreceding, -1)
    created = F.col("operation") == "CREATE"

    def changes(value: Column, names: Column, initial: Column) -> Column:
        set_to = F.when(F.col("_valid") & names, F.struct(value.alias("v")))
        before = F.coalesce(F.last(set_to, ignorenulls=True).over(earlier), F.struct(initial.alias("v")))
        return names & ~value.eqNullSafe(before["v"])

    changed = [changes(
        F.when(created, F.coalesce(F.col("fields")[f], F.lit(""))).otherwise(F.col("fields")[f]),
        created | ((F.col("operation") == "UPDATE") & F.coalesce(F.map_contains_key("fields", F.lit(f)), F.lit(False))),
        F.col(f"initial.{f}"),
    ) for f in SCD1_FIELDS]
    flag = F.col("operation") != "DEACTIVATE"
    changed.append(changes(flag, created | F.col("operation").isin("DEACTIVATE", "REACTIVATE"), F.coalesce("initial.is_active", F.lit(True))))
    initial = dim.select("department_id", F.struct(*SCD1_FIELDS, "is_active").alias("initial"))
    applied = F.col("_valid") & (created | reduce(Column.__or__, changed))
    return requests.join(initial, "department_id", "left").select(
        "request_id", F.when(applied, "applied").otherwise("no_change").alias("outcome"))


def apply_department_requests(dim: DataFrame, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Type 1 department changes, in ``(effective_date, request_id)`` order.

    CREATE of an unknown id inserts it active (missing fields ''); UPDATE of
    a known id overwrites the named fields; DEACTIVATE and REACTIVATE set the
    active flag. Operations on unknown ids, CREATE of known ids and requests
    that set what is already there change nothing. Returns ``(dimension, outcome per request)``.
    """
    reqs = requests.where((F.col("entity_type") == "DEPARTMENT") & F.col("effective_date").isNotNull())
    key = F.when(F.col("operation") == "CREATE", F.trim(F.col("fields")["department_id"])).otherwise(F.col("entity_id"))
    reqs = reqs.select(key.alias("department_id"), "request_id", "operation", F.col("effective_date").alias("eff"), "fields")
    order = F.struct("eff", "request_id")
    known = dim.select("department_id", F.lit(True).alias("_known"))
    creations = (
        reqs.where((F.col("operation") == "CREATE") & F.col("department_id").isNotNull() & (F.col("department_id") != ""))
        .join(known, "department_id", "left_anti")
        .groupBy("department_id")
        .agg(F.min_by(F.struct("request_id", "eff", "fields"), order).alias("c"))
        .select("department_id", F.col("c.request_id").alias("c_rid"), F.col("c.eff").alias("c_eff"), F.col("c.fields").alias("c_fields"))
    )
    j = reqs.join(known, "department_id", "left").join(creations, "department_id", "left")
    after_create = F.struct("eff", "request_id") > F.struct(F.col("c_eff").alias("eff"), F.col("c_rid").alias("request_id"))
    valid = (
        F.when(F.col("operation") == "CREATE", F.col("request_id") == F.col("c_rid"))
        .when(F.col("_known"), F.lit(True))
        .when(F.col("c_rid").isNotNull(), after_create)
        .otherwise(F.lit(False))
    )
    j = j.withColumn("_valid", F.coalesce(valid, F.lit(False)))
    ok = j.where("_valid")
    outcomes = _department_outcomes(j, dim)
    aggs = []
    for f in SCD1_FIELDS:
        named = (F.col("operation") == "UPDATE") & F.map_contains_key(F.col("fields"), F.lit(f))
        aggs.append(F.max_by(F.struct(F.col("fields")[f].alias("v")), F.when(named, order)).alias(f"u_{f}"))
    flag_op = F.col("operation").isin("DEACTIVATE", "REACTIVATE")
    aggs.append(F.max_by(F.col("operation") == "REACTIVATE", F.when(flag_op, order)).alias("u_active"))
    changes = ok.groupBy("department_id").agg(*aggs)
    created = creations.select(
        "department_id",
        F.col("department_id").alias("c_sk"),
        *[F.coalesce(F.col("c_fields")[f], F.lit("")).alias(f"c_{f}") for f in SCD1_FIELDS],
    )
    base = dim.select("department_sk", "department_id", *SCD1_FIELDS, "is_active")
    all_rows = base.join(created, "department_id", "full_outer").join(changes, "department_id", "left")
    out = all_rows.select(
        F.coalesce("department_sk", "c_sk").alias("department_sk"),
        "department_id",
        *[
            F.when(F.col(f"u_{f}").isNotNull(), F.col(f"u_{f}.v")).otherwise(F.coalesce(F.col(f), F.col(f"c_{f}"))).alias(f)
            for f in SCD1_FIELDS
        ],
        F.coalesce(F.col("u_active"), F.col("is_active"), F.lit(True)).alias("is_active"),
    )
    return out, outcomes


__all__ = [
    "EMPLOYEE_SPEC", "POSITION_SPEC", "Type2Spec", "apply_department_requests", "latest_closed_versions",
    "replay_entity", "replay_type2",
]
