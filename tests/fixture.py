"""The 11-row edge fixture: ties, the cut-off boundary, the sentinel day,
null counts, codes and persons. The records are made up for the tests."""

from __future__ import annotations

import datetime as dt

from histra.sources.schemas import SENTENCE_ROWS

UTC = dt.timezone.utc

# (source_row, person, begin day, code, offense_count)
EDGE_ROWS = [
    (1, 1, dt.date(1990, 5, 1), "C31", 1),
    (2, 1, dt.date(1990, 5, 1), "C31", 2),
    (3, 1, dt.date(1997, 2, 3), "D21", 1),
    (4, 2, dt.date(1996, 1, 1), "C10", 1),
    (5, 2, dt.date(1996, 1, 2), "C10", 3),
    (6, 3, dt.date(2000, 5, 9), "B26", 2),
    (7, 4, dt.date(1800, 1, 1), "C31", 1),
    (8, 4, dt.date(2001, 1, 1), "C31", None),
    (9, 5, dt.date(1999, 9, 9), None, 1),
    (10, 6, dt.date(2005, 1, 1), "C02", 1),
    (11, None, dt.date(1985, 1, 1), "A01", 1),
]


def edge_sentences(spark):
    names = [f.name for f in SENTENCE_ROWS.fields]
    rows = []
    for src, person, day, code, count in EDGE_ROWS:
        rec = dict.fromkeys(names)
        rec.update(
            source_row=src,
            idnumbercomb=person,
            id_number=1000 + src,
            inmate_name="MADE UP",
            begin_date=dt.datetime(day.year, day.month, day.day, tzinfo=UTC),
            offense_arrest_cd=code,
            offense_arrest=None if code is None else f"DESC {code}",
            offense_count=count,
            recorded_at=dt.datetime(2019, 1, 1, tzinfo=UTC),
        )
        rows.append(tuple(rec[n] for n in names))
    return spark.createDataFrame(rows, SENTENCE_ROWS)
