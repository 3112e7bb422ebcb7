"""General governance job: named inputs, transform steps and outputs, composed lazily.

A job is a mapping of step names to steps. An input step reads a table; a transform
step is a function of the frames it depends on; an output step conforms a frame to
its target contract, drops rows missing required values or holding codes outside
their data standards, fails if nothing is left, and loads the target. Steps are
resolved by name into one lazy plan per output, so Catalyst sees each output whole:
filters reach the scans and unused columns are never read.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from steward.operators.conform import (Contract, StandardRule, coalesce_sources, conform_to_target,
                                       enforce_domains, enforce_not_null, require_rows)
from steward.sources.sinks import LoadReport, Target, write_append, write_overwrite, write_upsert, read_target


@dataclass(frozen=True)
class Input:
    """Read a table: ``reader(spark)`` returns its DataFrame."""

    reader: Callable[[SparkSession], DataFrame]


@dataclass(frozen=True)
class Transform:
    """A step computed from earlier steps: ``fn(*frames)`` in the order of ``depends_on``."""

    depends_on: Sequence[str]
    fn: Callable[..., DataFrame]


@dataclass(frozen=True)
class Output:
    """Conform, check and load the result of step ``source``.

    Give ``mappings`` (source column, target column) for a one-to-one output, or
    ``fields`` (target column, ranked source columns) for an output that takes the
    first non-NULL of several sources. ``mode`` is overwrite, append or upsert.
    """

    source: str
    contract: Contract
    target: Target
    mode: str = "overwrite"
    mappings: Sequence[tuple[str, str]] = ()
    fields: Sequence[tuple[str, Sequence[str]]] = ()
    standards: Sequence[StandardRule] = ()
    standards_table: Callable[[SparkSession], DataFrame] | None = None
    new_version: Target | None = None
    keep_definition: bool = True


@dataclass
class Job:
    """Named steps of one governance job."""

    steps: Mapping[str, Input | Transform | Output]
    _frames: dict[str, DataFrame] = field(default_factory=dict)

    def validate(self) -> None:
        """At least one input and one output; every dependency exists; no cycle."""
        kinds = [type(s) for s in self.steps.values()]
        if Input not in kinds or Output not in kinds:
            raise ValueError("a job needs at least one input and one output")
        for name, step in self.steps.items():
            deps = step.depends_on if isinstance(step, Transform) else [step.source] if isinstance(step, Output) else []
            for d in deps:
                if d not in self.steps or isinstance(self.steps[d], Output):
                    raise ValueError(f"step {name!r} depends on unknown step {d!r}")

    def frame(self, spark: SparkSession, name: str, _path: tuple = ()) -> DataFrame:
        """The lazy DataFrame of an input or transform step."""
        if name in _path:
            raise ValueError(f"cycle through {name!r}")
        if name not in self._frames:
            step = self.steps[name]
            if isinstance(step, Input):
                self._frames[name] = step.reader(spark)
            elif isinstance(step, Transform):
                upstream = [self.frame(spark, d, _path + (name,)) for d in step.depends_on]
                self._frames[name] = step.fn(*upstream)
            else:
                raise ValueError(f"{name!r} is an output")
        return self._frames[name]


def conformed(spark: SparkSession, frame: DataFrame, out: Output) -> DataFrame:
    """An output's rows as they will be loaded: conformed, required values present, codes allowed."""
    if out.fields:
        df = coalesce_sources(frame, out.fields, out.contract)
    else:
        df = conform_to_target(frame, out.mappings, out.contract)
    required = [c.name for c in out.contract.columns if c.not_null]
    df = enforce_not_null(df, required) if required else df
    if out.standards:
        if out.standards_table is None:
            raise ValueError("standards need a standards table")
        df = enforce_domains(df, out.standards, out.standards_table(spark))
    return df


def load(spark: SparkSession, df: DataFrame, out: Output) -> LoadReport:
    """Load conformed rows by the output's mode; no surviving row fails the load."""
    if out.mode == "overwrite":  # writes nothing if there is no row
        report = write_overwrite(spark, df, out.target, keep_definition=out.keep_definition)
        if not report.rows_written and (out.standards or any(c.not_null for c in out.contract.columns)):
            raise ValueError(f"load of {out.target.name}: no row survives the checks; nothing was written")
        return report
    require_rows(df, f"load of {out.target.name}")
    if out.mode == "append":
        return write_append(spark, df, out.target)
    if out.mode == "upsert":
        if out.new_version is None:
            raise ValueError("an upsert writes a new table version; give new_version")
        current = read_target(spark, out.target)
        return write_upsert(spark, current, df, out.contract.keys, out.new_version)
    raise ValueError(f"unknown load mode {out.mode!r}")


def run(spark: SparkSession, job: Job) -> list[LoadReport]:
    """Run every output of a job; returns one load report per output."""
    job.validate()
    reports = []
    for name, step in job.steps.items():
        if isinstance(step, Output):
            frame = job.frame(spark, step.source)
            reports.append(load(spark, conformed(spark, frame, step), step))
    return reports
