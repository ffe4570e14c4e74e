"""Files that arrive one after the other are loaded once, typed, with unusable rows set aside."""

from __future__ import annotations

import datetime
import shutil
from collections import Counter

import pytest

from dimfold.session import configure
from dimfold.sources.csv import write_csv
from dimfold.sources.loading import load_csv_files
from dimfold.sources.tables import WEB_EVENTS_SCHEMA
from dimfold.streaming import sinks

REQUIRED = ["host", "url", "event_time"]
NOON = datetime.datetime(2023, 1, 1, 12, 0, 0, 123456)
#: Made-up events whose texts test quoting.
EVENTS = [("/a,b", "say \"hi\"", 1, 2, "h", NOON), (" /x ", " ", None, None, "H", NOON), ("/\\n\\", "a\nb\r\nc", 1, 2, "h\u00e9", NOON), ("/q", "\r", 5, 6, "h", NOON),
          ("/a", None, 3, None, "h", NOON), ("/a", None, 3, None, "h", NOON), ("\"", "\"\"", 7, 7, "'", NOON), ("#c", "null", 7, 7, "-", NOON)]
UNUSABLE = [(None, None, 1, 1, "h", NOON), ("/a", "x", 1, 1, None, None)]


@pytest.mark.parametrize("begun_in_two_folders", [False, True])
def test_each_file_is_loaded_once(spark, tmp_path, begun_in_two_folders):
    configure(spark)
    inbox, base = tmp_path / "inbox", str(tmp_path / "base")
    if begun_in_two_folders:  # and interrupted in its first batch
        spark.createDataFrame(EVENTS, WEB_EVENTS_SCHEMA).write.parquet(f"{base}/loaded/batch_id=0")
    for i, rows in enumerate((EVENTS[:3], EVENTS[3:] + UNUSABLE)):
        write_csv(spark.createDataFrame(rows, WEB_EVENTS_SCHEMA).coalesce(1), str(inbox / str(i)))
        loaded, aside = load_csv_files(spark, str(inbox), WEB_EVENTS_SCHEMA, REQUIRED, base)
        assert loaded.count() == (3, len(EVENTS))[i]
    [first] = (inbox / "0").glob("part-*.csv")
    (inbox / "again").mkdir()
    shutil.copy(first, inbox / "again" / first.name)
    (inbox / "broken").mkdir()
    (inbox / "broken" / "x.csv").write_text("url,referrer,user_id,device_id,host,event_time\n/a,,many,,h,2023-01-01T12:00:00.000000\n")
    loaded, aside = load_csv_files(spark, str(inbox), WEB_EVENTS_SCHEMA, REQUIRED, base)
    assert Counter(map(tuple, loaded.collect())) == Counter(EVENTS)
    assert sorted((r.reason, r.source_file == "x.csv") for r in aside.collect()) == [
        ("does not fit the declared columns", True), ("missing host,event_time", False), ("missing url", False)]


def test_a_batch_is_read_and_written_once(spark, tmp_path, monkeypatch):
    configure(spark)
    written, replace_batch = [], sinks.replace_batch

    def noted(*args, **options):
        write = replace_batch(*args, **options)

        def note(batch, batch_id):
            write(batch, batch_id)
            written.append((batch_id, batch.storageLevel.useMemory or batch.storageLevel.useDisk or "InMemory" in batch._jdf.queryExecution().toString()))

        return note

    monkeypatch.setattr(sinks, "replace_batch", noted)
    write_csv(spark.createDataFrame(EVENTS + UNUSABLE, WEB_EVENTS_SCHEMA).coalesce(1), str(tmp_path / "inbox"))
    loaded, aside = load_csv_files(spark, str(tmp_path / "inbox"), WEB_EVENTS_SCHEMA, REQUIRED, str(tmp_path / "base"))
    assert (loaded.count(), aside.count()) == (len(EVENTS), len(UNUSABLE))
    assert written == [(0, False)]


def test_files_without_rows_or_without_unusable_ones(spark, tmp_path):
    configure(spark)
    (tmp_path / "inbox").mkdir()
    for i, line in enumerate(("", "/a,,1,,h,2023-01-01T12:00:00.000000\n")):
        (tmp_path / "inbox" / f"{i}.csv").write_text("url,referrer,user_id,device_id,host,event_time\n" + line)
        loaded, aside = load_csv_files(spark, str(tmp_path / "inbox"), WEB_EVENTS_SCHEMA, REQUIRED, str(tmp_path / "base"))
        assert (loaded.count(), aside.count()) == (i, 0)
