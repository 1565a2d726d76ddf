"""Landed page file names: ``YYYY-MM-DD_HH-MM-SS_<page>.json``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Run start as date and wall-clock time, then the page number (no padding).
FILE_NAME_PATTERN = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})_([0-9]{2})-([0-9]{2})-([0-9]{2})_([0-9]+)\.json\z"
RUN_TS_FORMAT = "yyyy-MM-dd_HH-mm-ss"


def stage_name(path: Column) -> Column:
    """The name a staged file is loaded under: its path inside the stage, so
    files of one base name in different folders stay apart."""
    return F.regexp_replace(path, r"^stage/", "")


def base_name(path: Column) -> Column:
    """The last part of a path, which carries the run time and page number."""
    return F.regexp_extract(path, r"[^/]*$", 0)


def page_file_name(run_ts: Column, page: Column) -> Column:
    """File name a page lands under, from the run start time and page number."""
    return F.concat(F.date_format(run_ts, RUN_TS_FORMAT), F.lit("_"),
                    page.cast("string"), F.lit(".json"))


def parse_page_file_name(name: Column) -> Column:
    """Struct ``(run_ts timestamp_ntz, page int, conforming boolean)`` of a name.

    A conforming name matches the pattern with a real date and time; otherwise
    ``run_ts`` and ``page`` are NULL and ``conforming`` is false.
    """
    def part(i: int) -> Column:
        return F.regexp_extract(name, FILE_NAME_PATTERN, i)

    matches = name.rlike(FILE_NAME_PATTERN)
    ts = F.try_make_timestamp_ntz(part(1).cast("int"), part(2).cast("int"), part(3).cast("int"),
                                  part(4).cast("int"), part(5).cast("int"),
                                  part(6).cast("decimal(16,6)"))
    page = part(7).try_cast("int")
    # make_timestamp reads second 60 as the next minute; a name with it is not valid.
    ok = F.coalesce(matches & ts.isNotNull() & page.isNotNull() & (part(6).cast("int") < 60),
                    F.lit(False))
    return F.struct(F.when(ok, ts).alias("run_ts"), F.when(ok, page).alias("page"),
                    ok.alias("conforming"))

