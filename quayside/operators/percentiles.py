"""Exact continuous percentiles, computed in parallel.

The continuous percentile at ``p`` over the sorted non-null values v0..v(n-1) is
``v[k] + (x - k) * (v[k + 1] - v[k])`` with ``x = p * (n - 1)`` and ``k = floor(x)``.

Spark's ``percentile`` aggregate gets this right but merges every distinct value of a column in
a single task, which does not scale to columns with billions of distinct values. Here instead:

1. one pass brackets each target rank with ``percentile_approx`` (whose rank error is at most
   n / accuracy);
2. a second pass counts the values, those below each bracket and those inside it, and a
   value -> count histogram of the values inside is collected only after its size was checked;
3. the two neighbouring ranks are read off the histogram and interpolated with exact decimals.

A bracket that misses its rank, or holds too many values, is narrowed with another
approximate pass over its own values. The result is exact: with cent inputs and two-digit ``p``
it has at most four decimals and is returned as a ``Decimal``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from decimal import ROUND_FLOOR, ROUND_HALF_UP, Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.text import col
from quayside.operators.timeline import running_totals

DEFAULT_ACCURACY = 10_000
# Targets per aggregate pass; wider requests run in chunks so plans stay small.
MAX_TARGETS_PER_PASS = 32
MAX_BRACKET_VALUES = 200_000
_MAX_ROUNDS = 16


def _targets(n: int, p: float) -> tuple[int, Decimal]:
    x = Decimal(repr(float(p))) * (n - 1)
    k = int(x.to_integral_value(rounding=ROUND_FLOOR))
    return k, x - k


def _interpolate(lo: Decimal, hi: Decimal | None, frac: Decimal) -> Decimal:
    if frac == 0 or hi is None:
        return lo
    return lo + frac * (hi - lo)


def exact_percentile_values(
    df: DataFrame,
    columns: Sequence[str],
    percentiles: Sequence[float],
    accuracy: int = DEFAULT_ACCURACY,
    max_bracket: int = MAX_BRACKET_VALUES,
) -> dict[tuple[str, float], Decimal | None]:
    """Exact continuous percentiles of numeric ``columns`` of ``df``; None when a column has no value.

    Runs a few Spark jobs per narrowing round (one round suffices unless a bracket is too large); only
    histograms of bracketed values reach the driver, of about ``max_bracket`` values together.
    """
    if not columns:
        return {}
    per_column = max(1, MAX_TARGETS_PER_PASS // max(1, len(percentiles)))
    if len(columns) > per_column:
        chunks = [columns[i : i + per_column] for i in range(0, len(columns), per_column)]
        with ThreadPoolExecutor(max_workers=4) as pool:
            parts = pool.map(
                lambda chunk: exact_percentile_values(df, chunk, percentiles, accuracy, max_bracket), chunks
            )
            merged: dict[tuple[str, float], Decimal | None] = {}
            for part in parts:
                merged.update(part)
        return merged
    # A bracket shrinks to about 4 / accuracy of its rows per round; once it holds fewer rows
    # than that it cannot shrink further, so it must then be small enough to collect.
    max_bracket = max(max_bracket // (len(columns) * len(percentiles)), 4 * accuracy)
    # Ranks are filled in once the first pass has counted the values.
    todo = {
        (c, float(p)): {
            "p": float(p), "ranks": None, "frac": None, "lo": None, "hi": None, "below": 0,
            "inside": None, "margin": 2.0 / accuracy, "prev": None,
        }
        for c in columns
        for p in percentiles
    }
    result: dict[tuple[str, float], Decimal | None] = {}

    for _ in range(_MAX_ROUNDS):
        if not todo:
            break
        _bracket(df, todo, accuracy)
        resolved = _resolve(df, todo, max_bracket)
        for key, value in resolved.items():
            result[key] = value
            del todo[key]
    if todo:
        raise RuntimeError(f"Percentile brackets did not converge for {sorted(todo)}")
    return result


def _bracket(df: DataFrame, todo: dict, accuracy: int) -> None:
    """Approximate value bounds around each target's ranks, within its last covering bracket.

    The margin is at least the approximation's guaranteed rank error relative to the bracket,
    so each round shrinks the bracket by roughly ``accuracy / 4``.
    """
    aggs = []
    keys = list(todo)
    for j, (c, _p) in enumerate(keys):
        t = todo[(c, _p)]
        v = col(c)
        inside = v.isNotNull()
        if t["prev"] is not None:
            inside = inside & _in_range(v, df.schema[c].dataType, *t["prev"])
        margin = t["margin"]
        if t["ranks"] is None:
            lo_q, hi_q = max(0.0, t["p"] - margin), min(1.0, t["p"] + margin)
        else:
            m, base = t["inside"], t["below"]
            lo_q = max(0.0, (t["ranks"][0] - base) / max(m, 1) - margin)
            hi_q = min(1.0, (t["ranks"][-1] - base + 1) / max(m, 1) + margin)
        aggs.append(F.percentile_approx(F.when(inside, v), [lo_q, hi_q], accuracy).alias(f"b{j}"))
    row = df.agg(*aggs).first()
    for j, key in enumerate(keys):
        bounds = row[f"b{j}"]
        if bounds is None or bounds[0] is None:
            todo[key]["lo"] = todo[key]["hi"] = None
        else:
            todo[key]["lo"], todo[key]["hi"] = _as_decimal(bounds[0]), _as_decimal(bounds[1])


def _in_range(v: Column, dt, lo, hi, lo_open: bool = False, hi_open: bool = False) -> Column:
    low, high = F.lit(lo).cast(dt), F.lit(hi).cast(dt)
    return (v > low if lo_open else v >= low) & (v < high if hi_open else v <= high)


def _as_decimal(v) -> Decimal:
    return v if isinstance(v, Decimal) else Decimal(repr(v)) if isinstance(v, float) else Decimal(v)


def _resolve(df: DataFrame, todo: dict, max_bracket: int) -> dict:
    """Count below and inside each bracket; read exact ranks from bounded histograms.

    Ranks that fall in the copies of an end value, or a bracket holding only its two end values,
    resolve at once from exact counts. Otherwise the histogram is collected when the bracket holds
    at most ``max_bracket`` rows (an exact bound on its size); wider brackets are narrowed.
    """
    out = {}
    for key in [k for k, t in todo.items() if t["lo"] is None]:
        out[key] = None  # no value at all in the column
    keys = [k for k in todo if k not in out]
    if not keys:
        return out
    aggs = [F.count(col(c)).alias(f"n_{i}") for i, c in enumerate(dict.fromkeys(k[0] for k in keys))]
    column_index = {c: i for i, c in enumerate(dict.fromkeys(k[0] for k in keys))}
    for j, (c, _p) in enumerate(keys):
        t = todo[(c, _p)]
        v, dt = col(c), df.schema[c].dataType
        lo, hi = F.lit(t["lo"]).cast(dt), F.lit(t["hi"]).cast(dt)
        inside = (v >= lo) & (v <= hi)
        aggs += [
            F.count_if(v < lo).alias(f"below{j}"),
            F.count_if(inside).alias(f"in{j}"),
            F.count_if(v == lo).alias(f"eqlo{j}"),
            F.count_if(inside & (v < hi)).alias(f"lthi{j}"),
            F.count_if(v == hi).alias(f"eqhi{j}"),
        ]
    row = df.agg(*aggs).first()
    ready = []
    for j, key in enumerate(keys):
        t = todo[key]
        if t["ranks"] is None:
            n = row[f"n_{column_index[key[0]]}"]
            k, frac = _targets(n, t["p"])
            t["ranks"], t["frac"], t["inside"] = ([k] if frac == 0 or k + 1 >= n else [k, k + 1]), frac, n
        below, inside = row[f"below{j}"], row[f"in{j}"]
        eq_lo, lt_hi, eq_hi = row[f"eqlo{j}"], row[f"lthi{j}"], row[f"eqhi{j}"]
        first, last = t["ranks"][0], t["ranks"][-1]
        covers = below <= first and below + inside > last
        if not covers:
            # Missed the ranks: keep the last covering bracket and widen the margin.
            t["margin"] = min(1.0, t["margin"] * 4)
        elif below + eq_lo > last:
            out[key] = t["lo"]
        elif below + lt_hi <= first:
            out[key] = t["hi"]
        elif inside == eq_lo + eq_hi:
            # Only the two end values occur: each rank takes the value whose copies hold it.
            picked = [t["lo"] if r < below + eq_lo else t["hi"] for r in t["ranks"]]
            out[key] = _interpolate(picked[0], picked[1] if len(picked) > 1 else None, t["frac"])
        elif inside <= max_bracket:
            ready.append((j, key, below))
        else:
            # Narrow to this bracket, leaving out an end value whose copies cannot hold the ranks.
            lo_open = below + eq_lo <= first
            hi_open = below + lt_hi > last
            t["below"] = below + (eq_lo if lo_open else 0)
            t["inside"] = (lt_hi if hi_open else inside) - (eq_lo if lo_open else 0)
            t["prev"] = (t["lo"], t["hi"], lo_open, hi_open)
    if not ready:
        return out
    structs = []
    for j, key, _below in ready:
        c = key[0]
        t = todo[key]
        v, dt = col(c), df.schema[c].dataType
        lo, hi = F.lit(t["lo"]).cast(dt), F.lit(t["hi"]).cast(dt)
        structs.append(F.when((v >= lo) & (v <= hi), F.struct(F.lit(j).alias("j"), v.cast("string").alias("v"))))
    cap = 2 * max_bracket * len(ready)
    hist = (
        df.select(F.explode(F.array(*structs)).alias("h"))
        .where(F.col("h").isNotNull())
        .groupBy("h.j", "h.v")
        .count()
        .limit(cap + 1)
        .collect()
    )
    if len(hist) > cap:
        for j, key, below in ready:
            t = todo[key]
            t["below"], t["inside"], t["prev"] = below, row[f"in{j}"], (t["lo"], t["hi"], False, False)
        return out
    by_target: dict[int, list[tuple[Decimal, int]]] = {}
    for r in hist:
        by_target.setdefault(r["j"], []).append((Decimal(r["v"]), r["count"]))
    for j, key, below in ready:
        values = sorted(by_target.get(j, []))
        picked = []
        pos = below
        for value, n in values:
            while len(picked) < len(todo[key]["ranks"]) and todo[key]["ranks"][len(picked)] < pos + n:
                picked.append(value)
            pos += n
        out[key] = _interpolate(picked[0], picked[1] if len(picked) > 1 else None, todo[key]["frac"])
    return out


def exact_medians(tables: Mapping[str, DataFrame], columns: Sequence[tuple[str, str]]) -> dict[tuple[str, str], float | None]:
    """Exact median, as a double, of each numeric (table, column); None if it has no value. NaN is the largest.

    All columns are turned into rows of column and value and selected from together, so many tables of a
    thousand columns take as many passes as one of ten. Equal values are counted before they are
    shuffled. Only the medians reach the driver.
    """
    counts = []
    for name, df in tables.items():
        cells = [F.struct(F.lit(i).alias("column"), col(c).cast("double").alias("value")) for i, (table, c) in enumerate(columns) if table == name]
        if cells:
            values = df.select(F.explode(F.array(*cells)).alias("cell")).select("cell.*").where("value IS NOT NULL")
            counts.append(values.groupBy("column", "value").agg(F.count("*").alias("n")))
    if not counts:
        return {}
    placed = running_totals(reduce(DataFrame.union, counts), "column", ["value"], ["n"])
    sizes = placed.groupBy("column").agg(F.sum("n").alias("size"))

    def at(rank: str) -> Column:
        return F.max(F.when(F.expr(f"n_before <= {rank} AND {rank} < n_before + n"), F.col("value")))

    middle = placed.join(F.broadcast(sizes), "column").groupBy("column").agg(at("(size - 1) div 2").alias("low"), at("size div 2").alias("high"))
    found = {row["column"]: row.low if row.low == row.high else (row.low + row.high) / 2 for row in middle.collect()}
    return {column: found.get(i) for i, column in enumerate(columns)}


def percentile_table(
    df: DataFrame, columns: Sequence[str], percentiles: Sequence[float], data_type: str = "decimal(16,4)"
) -> DataFrame:
    """Long table ``column_name, percentile, value`` of exact percentiles."""
    values = exact_percentile_values(df, columns, percentiles)
    rows = [(c, float(p), values[(c, float(p))]) for c in columns for p in percentiles]
    schema = f"column_name string, percentile double, value {data_type}"
    return df.sparkSession.createDataFrame(
        [(c, p, None if v is None else _quantize(v, data_type)) for c, p, v in rows], schema
    )


def _quantize(v: Decimal, data_type: str) -> Decimal:
    scale = int(data_type.split(",")[1].rstrip(")")) if "," in data_type else 0
    return v.quantize(Decimal(1).scaleb(-scale), rounding=ROUND_HALF_UP)


def percentile_row(
    df: DataFrame, columns: Sequence[str], p: float, names: Sequence[str], data_type: str = "decimal(14,4)"
) -> DataFrame:
    """One-row DataFrame of exact percentiles ``p`` of ``columns``, named ``names``."""
    values = exact_percentile_values(df, columns, [p])
    row = tuple(None if values[(c, float(p))] is None else _quantize(values[(c, float(p))], data_type) for c in columns)
    return df.sparkSession.createDataFrame([row], ", ".join(f"{n} {data_type}" for n in names))
