"""The command line end to end: publish CSV files, ingest them, report."""

from __future__ import annotations

import os
import tempfile
import time

from tunefeed.cli import main

# Made-up CSV objects with a quoted comma, a cleaned year, an invalid row and
# a header repeated inside a file.
FILES = {
    "one.csv": 'THEME,TITLE,ARTIST,YEAR,SPOTIFY_URL\nLove,"Hello, World",Ann,1970,\nDance,Beat,Bo,"1,985",\n',
    "two.csv": "THEME,TITLE,ARTIST,YEAR,SPOTIFY_URL\nNight,Dark,Cy,1970,\nNight,,Dee,1971,\n"
               "THEME,TITLE,ARTIST,YEAR,SPOTIFY_URL\n",
}


def test_publish_ingest_report(spark, capsys):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    os.makedirs(f"{base}/bucket")
    for name, text in FILES.items():
        with open(f"{base}/bucket/{name}", "w", encoding="utf-8") as fh:
            fh.write(text)
    topic = ["--topic-path", f"{base}/topic"]
    main(["publish", "--bucket", f"{base}/bucket", "--log", f"{base}/log", *topic], spark=spark)
    main(["publish", "--bucket", f"{base}/bucket", "--log", f"{base}/log", *topic], spark=spark)
    assert spark.read.parquet(f"{base}/topic").count() == 2
    table = f"cli_songs_{int(time.time() * 1000)}"
    where = ["--table", table, "--location", f"{base}/table"]
    main(["ingest", *topic, *where, "--checkpoint", f"{base}/cp", "--stream-id", "cli", "--once"], spark=spark)
    capsys.readouterr()
    main(["report", *where], spark=spark)
    assert capsys.readouterr().out.splitlines() == ["1970 -> 2", "1985 -> 1"]
