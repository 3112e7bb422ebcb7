"""Queries whose output is not fixed row for row, checked against their laws or a brute-force version."""

from __future__ import annotations

import math
import re

import pyarrow.parquet as pq
import pytest

from steward.plans import governance_jobs as gj
from steward.plans import master_jobs as mj
from steward.plans import supervision as sv
from tests.conftest import duck


def test_approximate_daily_cars_within_five_percent(spark, mid_dir):
    got = {r.day: r.est_cars for r in sv.approx_daily_active_cars(spark, mid_dir).collect()}
    exact = dict(duck(mid_dir).sql(
        "SELECT CAST(timezone('UTC', trigger_time) AS DATE), COUNT(DISTINCT car_license) FROM equipment_temperature "
        "WHERE trigger_time IS NOT NULL GROUP BY 1").fetchall())
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.05 * n


def test_quantiles_within_rank_tolerance(spark, mid_dir):
    got = {r.school_code: (r.p50, r.p95) for r in sv.temperature_quantiles_by_school(spark, mid_dir).collect()}
    values: dict[int, list[float]] = {}
    for code, v in duck(mid_dir).sql(
            "SELECT e.school_code, TRY_CAST(trim(r.temperature) AS DOUBLE) FROM "
            "(SELECT DISTINCT * FROM equipment_temperature) r JOIN equipment e ON e.id = r.equipment_id "
            "WHERE TRY_CAST(trim(r.temperature) AS DOUBLE) IS NOT NULL").fetchall():
        values.setdefault(code, []).append(v)
    assert set(got) == set(values)
    for code, vs in values.items():
        vs.sort()
        n = len(vs)
        for q, est in zip((0.5, 0.95), got[code]):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vs) if v == est]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1


def test_alarm_recovery_quantiles_within_rank_tolerance(spark, mid_dir):
    got = {(r.alarm_type, r.alarm_level): r for r in sv.alarm_recovery_quantiles(spark, mid_dir).collect()}
    values: dict[tuple, list[float]] = {}
    for t, lvl, m in duck(mid_dir).sql(
            "SELECT alarm_type, alarm_level, (epoch_us(recover_time) - epoch_us(trigger_time)) / 60000000.0 "
            "FROM equipment_alarms WHERE recover_time >= trigger_time").fetchall():
        values.setdefault((t, lvl), []).append(m)
    assert set(got) == set(values)
    for k, vs in values.items():
        vs.sort()
        n = len(vs)
        assert got[k].recovered == n
        for q, est in ((0.5, got[k].p50_minutes), (0.95, got[k].p95_minutes)):
            ranks = [i + 1 for i, v in enumerate(vs) if abs(v - est) < 1e-9]
            assert ranks and min(abs(r - math.ceil(q * n)) for r in ranks) <= 0.01 * n + 1


def test_dedup_any_keeps_one_whole_input_row_per_key(spark, odd_dir):
    out = gj.dedup_cars_any(spark, odd_dir).collect()
    src = {tuple(r.values()) for r in pq.read_table(f"{odd_dir}/coach_cars.parquet",
                                                    columns=["id", "vin", "car_license", "school_code"]).to_pylist()}
    keys = [(r.vin, r.car_license) for r in out]
    assert len(keys) == len(set(keys)) == len({(v, p) for _, v, p, _ in src})
    assert all(tuple(r) in src for r in out)


def test_row_numbers_distinct_and_ids_kept(spark, mid_dir):
    out = gj.number_rows(spark, mid_dir).collect()
    ids = sorted(r.id for r in out)
    assert len({r.row_id for r in out}) == len(out) and None not in {r.row_id for r in out}
    assert ids == sorted(pq.read_table(f"{mid_dir}/equipment_temperature.parquet", columns=["id"])["id"].to_pylist())


def test_master_records_come_from_one_combination(spark, odd_dir):
    out = mj.car_master_build(spark, odd_dir).collect()
    combos: dict[str, set] = {}
    for row in duck(odd_dir).sql("""
        SELECT c.car_license, COALESCE(c.vin, f.vin), COALESCE(c.plate_color_name, f.plate_color_name),
               COALESCE(c.model_id, f.model_id), COALESCE(c.school_code, f.school_code), a.upload_interval
        FROM coach_cars c LEFT JOIN car_filings f ON f.car_license = c.car_license
        LEFT JOIN equipment_arguments a ON a.car_license = c.car_license""").fetchall():
        combos.setdefault(row[0], set()).add(tuple(row))
    assert len(out) == len(combos)
    for r in out:
        assert tuple(r) in combos[r.car_license]


FAIL_SQL = r"""
WITH t AS (SELECT *, row_number() OVER (PARTITION BY id) AS copy_no, TRY_CAST(trim(temperature) AS DOUBLE) AS v
           FROM equipment_temperature)
SELECT id, car_license, temperature, gmt_create, list_sort(list_filter([
  CASE WHEN temperature IS NULL OR temperature = '' THEN 'temperature:integrality' END,
  CASE WHEN v IS NULL OR isnan(v) OR v < -40 OR v > 85 THEN 'temperature:accuracyValue' END,
  CASE WHEN contains(temperature, ' ') THEN 'temperature:blank' END,
  CASE WHEN collection_type IS NULL OR collection_type NOT IN ('1', '2', '3') THEN 'collection_type:range' END,
  CASE WHEN car_license IS NULL OR NOT regexp_full_match(car_license, '[\x{4E00}-\x{9FA5}][A-Z][A-HJ-NP-Z0-9]{5}学')
       THEN 'car_license:accuracyVarchar' END,
  CASE WHEN copy_no > 1 THEN 'id:unique' END,
  CASE WHEN trigger_time IS NULL OR NOT (trigger_time < gmt_create) THEN 'trigger_time,gmt_create:time' END],
  lambda x: x IS NOT NULL)) AS fails
FROM t
"""


def _flat(violations) -> list[str]:
    return sorted(f"{c}:{k}" for c, checks in violations.items() for k, ok in checks.items() if ok)


# ---- plain-Python statement of the roster rules, independent of the Spark expressions

WEIGHTS = (7, 9, 10, 5, 8, 4, 2, 1, 6, 3, 7, 9, 10, 5, 8, 4, 2)


def _blank(v):
    return v is None or v.strip(" \t\n\r\x0b\x0c\x1c\x1d\x1e\x1f　") == ""


def _upgrade(v):
    import datetime as dt
    if _blank(v) or len(v) == 18:
        return v
    if not re.fullmatch(r"\d{15}", v):
        return None
    body = v[:6] + ("20" if v[6:8] == "00" else "19") + v[6:]
    try:
        dt.date(int(body[6:10]), int(body[10:12]), int(body[12:14]))
    except ValueError:
        return None
    return body + "10X98765432"[sum(int(d) * w for d, w in zip(body, WEIGHTS)) % 11]


def _mask_name(v):
    if _blank(v):
        return v
    k = 2 if len(v) >= 4 else 1
    return v[:k] + "*" * (len(v) - k)


def _mask_id(v):
    if _blank(v) or not re.fullmatch(r"\w+", v, re.ASCII):
        return v
    if len(v) >= 17:
        return v[:6] + "*" * 8 + v[-4:]
    if len(v) >= 9:
        return v[:6] + "*" * 6 + v[-3:]
    return v


def _mask_phone(v):
    return v if _blank(v) or len(v) < 11 else v[:3] + "*****" + v[-3:]


def _strip_all(v):
    return None if v is None else "".join(ch for ch in v if not (ch.isspace() and ch not in "   "))


def test_roster_matches_plain_rules(spark, odd_dir):
    got = {r.coach_id: tuple(r) for r in gj.coach_roster_publish(spark, odd_dir).collect()}
    rows = pq.read_table(f"{odd_dir}/coaches.parquet").to_pylist()
    for r in rows:
        exp = (r["coach_id"], r["school_code"], _mask_name(_strip_all(r["name"])), _mask_id(_upgrade(r["id_card"])),
               _mask_phone(r["phone"]), r["position_name"])
        assert got[r["coach_id"]] == exp
    assert len(got) == len({r["coach_id"] for r in rows})


def test_governance_job_loads_every_output(spark, small_dir):
    audit = gj.governance_job(spark, small_dir).collect()
    assert len(audit) == 3 and all(r.rows_written > 0 and r.load_mode == "overwrite" for r in audit)


def test_master_job_append_and_upsert(spark, small_dir):
    from steward.session import fresh_path
    from steward.sources.sinks import Target, read_target

    spec = mj.car_master_spec(small_dir)
    target = Target(path=fresh_path(spark, "master"))
    first = mj.master_data_job(spark, spec, target, "overwrite")
    n = read_target(spark, target).count()
    assert first.rows_written == n
    mj.master_data_job(spark, spec, target, "append")
    assert read_target(spark, target).count() == 2 * n
    version = Target(path=fresh_path(spark, "master_v2"))
    report = mj.master_data_job(spark, spec, target, "upsert", new_version=version)
    assert (report.rows_before, report.rows_written, report.rows_after) == (2 * n, n, n)
    assert read_target(spark, version).select("car_license").distinct().count() == n
