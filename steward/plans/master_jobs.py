"""Master-data jobs: one master record per key from ranked sources, loaded with an audit row."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from steward.operators.master import MasterField, build_master
from steward.operators.ranking import keep_first
from steward.operators.relational import JoinSpec
from steward.session import fresh_path, shared_dir
from steward.sources.readers import read_table
from steward.sources.sinks import LoadReport, Target, audit_frame, exists, read_target, write_append, write_overwrite, \
    write_upsert, write_upsert_jdbc


@dataclass(frozen=True)
class Source:
    """A master-data source read from its own store, joined on ``left_field = right_field``."""

    alias: str
    reader: Callable[[SparkSession], DataFrame]
    left_field: str | None = None
    right_field: str | None = None


@dataclass(frozen=True)
class MasterSpec:
    """The left source, the right sources, the master fields and the master key."""

    left: Source
    rights: Sequence[Source]
    fields: Sequence[MasterField]
    keys: Sequence[str]


def master_records(spark: SparkSession, spec: MasterSpec) -> DataFrame:
    """One master record per key; every field of a record comes from one join combination."""
    rights = [JoinSpec(s.reader(spark), s.alias, s.left_field, s.right_field) for s in spec.rights]
    main = spec.left.reader(spark)
    return build_master(main, spec.left.alias, rights, spec.fields, spec.keys,
                        tie_break=[F.col(main.columns[0])])


def master_data_job(spark: SparkSession, spec: MasterSpec, target: Target, mode: str = "overwrite",
                    new_version: Target | None = None) -> LoadReport:
    """Build master records and load them by overwrite, append or upsert on the master key.

    An upsert changes a relational table in place, in one transaction; of a table of files it writes
    ``new_version``.
    """
    records = master_records(spark, spec)
    if mode == "overwrite":
        return write_overwrite(spark, records, target, keep_definition=False)
    if mode == "append":
        return write_append(spark, records, target)
    if mode == "upsert" and target.jdbc_url:
        return write_upsert_jdbc(spark, records, target, list(spec.keys))
    if mode == "upsert":
        if new_version is None:
            raise ValueError("an upsert writes a new table version; give new_version")
        if not exists(spark, target):  # the first version
            return replace(write_overwrite(spark, records, new_version, keep_definition=False), load_mode=mode)
        return write_upsert(spark, read_target(spark, target), records, list(spec.keys), new_version)
    raise ValueError(f"unknown load mode {mode!r}")


def car_master_spec(data_dir: str) -> MasterSpec:
    """Cars keyed by exact plate: register first, regulator filings second, terminal settings for the interval."""
    return MasterSpec(
        left=Source("C", lambda s: read_table(s, data_dir, "coach_cars",
                                              ["id", "car_license", "vin", "plate_color_name", "model_id",
                                               "school_code"])),
        rights=[
            Source("F", lambda s: read_table(s, data_dir, "car_filings",
                                             ["filing_id", "car_license", "vin", "plate_color_name", "model_id",
                                              "school_code"]), "car_license", "car_license"),
            Source("A", lambda s: read_table(s, data_dir, "equipment_arguments",
                                             ["id", "car_license", "upload_interval"]), "car_license", "car_license"),
        ],
        fields=[
            MasterField("car_license", ["C^car_license"]),
            MasterField("vin", ["C^vin", "F^vin"]),
            MasterField("plate_color_name", ["C^plate_color_name", "F^plate_color_name"]),
            MasterField("model_id", ["C^model_id", "F^model_id"]),
            MasterField("school_code", ["C^school_code", "F^school_code"]),
            MasterField("upload_interval", ["A^upload_interval"]),
        ],
        keys=["car_license"],
    )


def _build(spark: SparkSession, spec: MasterSpec, name: str, target: Target | None, mode: str) -> DataFrame:
    """Load a master table and read it back; each load adds a row to ``<name>_audit`` in the shared folder."""
    target = target or Target(path=fresh_path(spark, name))
    version = Target(path=fresh_path(spark, name)) if mode == "upsert" and not target.jdbc_url else None
    report = master_data_job(spark, spec, target, mode, version)
    audit_frame(spark, [report]).write.mode("append").parquet(f"{shared_dir(spark)}/steward/{name}_audit")
    return read_target(spark, version or target)


def car_master_build(spark: SparkSession, data_dir: str, target: Target | None = None,
                     mode: str = "overwrite") -> DataFrame:
    """Master car records per plate, loaded to the master table and read back.

    An upsert into a table of files writes a new version, which is the one returned.
    """
    return _build(spark, car_master_spec(data_dir), "car_master", target, mode)


def installation_spec(data_dir: str) -> MasterSpec:
    """Terminals with the car they were installed in: settings first, then the terminal, the register and the filings."""
    def source(alias: str, table: str, columns: list[str], left: str | None = None, right: str | None = None) -> Source:
        return Source(alias, lambda s: read_table(s, data_dir, table, columns), left, right)

    return MasterSpec(
        left=source("A", "equipment_arguments", ["id", "equipment_id", "car_license", "upload_interval"]),
        rights=[source("E", "equipment", ["id", "equipment_no", "school_code"], "equipment_id", "id"),
                source("C", "coach_cars", ["id", "car_license", "vin", "school_code"], "car_license", "car_license"),
                source("F", "car_filings", ["filing_id", "car_license", "vin", "school_code"], "car_license", "car_license")],
        fields=[MasterField("equipment_id", ["A^equipment_id"]), MasterField("car_license", ["A^car_license"]),
                MasterField("equipment_no", ["E^equipment_no"]), MasterField("vin", ["C^vin", "F^vin"]),
                MasterField("school_code", ["C^school_code", "F^school_code", "E^school_code"]),
                MasterField("upload_interval", ["A^upload_interval"])],
        keys=["equipment_id", "car_license"])


def terminal_installation_master(spark: SparkSession, data_dir: str, target: Target | None = None, mode: str = "overwrite") -> DataFrame:
    """One master record per terminal and car; all fields of a record come from one combination of its sources."""
    return _build(spark, installation_spec(data_dir), "terminal_installations", target, mode)


# ---------------------------------------------------------------- where the sources disagree

CAR_FACTS = ["vin", "plate_color_name", "model_id", "school_code"]


def _latest_facts(cars: DataFrame, newest: list[Column], side: str) -> DataFrame:
    """Each plate's newest row as ``(plate, fact, <side>_value)``, without surrounding white space and in upper case."""
    plain = lambda c: F.nullif(F.upper(F.regexp_replace(F.col(c).cast("string"), r"^\p{javaWhitespace}+|\p{javaWhitespace}+$", "")), F.lit(""))
    latest = keep_first(cars.withColumn("plate", plain("car_license")).where("plate is not null"), ["plate"], newest)
    facts = F.explode(F.array(*[F.struct(F.lit(c).alias("fact"), plain(c).alias("value")) for c in CAR_FACTS])).alias("f")
    return latest.select("plate", facts).select("plate", "f.fact", F.col("f.value").alias(f"{side}_value"))


def car_source_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facts on which the newest rows of the car register and of the regulator's filings disagree, one row per plate and fact."""
    register = _latest_facts(read_table(spark, data_dir, "coach_cars"), [F.desc("gmt_modify"), F.desc("id")], "register")
    filings = _latest_facts(read_table(spark, data_dir, "car_filings"), [F.desc("filed_at"), F.desc("filing_id")], "filing")
    return register.join(filings, ["plate", "fact"]).where("register_value != filing_value")


CAR_SOURCE_CONFLICTS_SQL = """
WITH c AS (
  SELECT * FROM (SELECT *, upper(trim(car_license)) AS plate, row_number() OVER (PARTITION BY upper(trim(car_license)) ORDER BY gmt_modify DESC, id DESC) AS n
                 FROM coach_cars WHERE trim(car_license) != '') WHERE n = 1),
f AS (
  SELECT * FROM (SELECT *, upper(trim(car_license)) AS plate, row_number() OVER (PARTITION BY upper(trim(car_license)) ORDER BY filed_at DESC, filing_id DESC) AS n
                 FROM car_filings WHERE trim(car_license) != '') WHERE n = 1),
b AS (
  SELECT c.plate, unnest(['vin', 'plate_color_name', 'model_id', 'school_code']) AS fact,
         unnest([upper(trim(c.vin)), upper(trim(c.plate_color_name)), upper(trim(c.model_id)), CAST(c.school_code AS VARCHAR)]) AS register_value,
         unnest([upper(trim(f.vin)), upper(trim(f.plate_color_name)), upper(trim(f.model_id)), CAST(f.school_code AS VARCHAR)]) AS filing_value
  FROM c JOIN f ON f.plate = c.plate)
SELECT * FROM b WHERE register_value != '' AND filing_value != '' AND register_value != filing_value
"""
