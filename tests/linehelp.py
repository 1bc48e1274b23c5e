"""Builders for made-up line tables used across the tests."""


def line_rows(path, lines, mtime=None):
    """(file_path, line_no, value, file_mtime) rows for made-up log lines of one file."""
    import datetime as dt
    mtime = mtime or dt.datetime(2026, 4, 20, tzinfo=dt.timezone.utc)
    return [dict(file_path=path, line_no=i + 1, value=v, file_mtime=mtime) for i, v in enumerate(lines)]


def lines_df(spark, rows):
    from tidewatch.sources.tables import LINE_SCHEMA
    return spark.createDataFrame([(r["file_path"], r["line_no"], r["value"], r["file_mtime"]) for r in rows],
                                 LINE_SCHEMA)
