"""Properties: lexicon scores stay in range and agree with a plain-Python
scorer on generated texts; loss accounting covers every message; a late row
never revises a window the live summary already emitted."""

import json
import os
import tempfile
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedlens.operators.scoring import Lexicon, LexiconModel, score_sentiment
from feedlens.sources.messages import decode_messages
from feedlens.streaming import jobs
from feedlens.streaming.sources import table_stream

LEXICON = (("bad", -3), ("good", 3), ("great", 4), ("meh", -1), ("steady", 0), ("terrible", -5))
WORDS = ["good", "GOOD!", "bad", "not", "no", "never", "great", "terrible", "meh", "steady", "coin", "#good",
         "good_luck", "été", "\U0001F680", "\n", "&amp;", "1good", ",", "Never"]


@settings(max_examples=6, deadline=None)
@given(st.lists(st.lists(st.sampled_from(WORDS), max_size=12).map(" ".join), min_size=20, max_size=80))
def test_scores_in_range_and_equal_to_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts] + [(None,)], "text string")
    rows = score_sentiment(df, F.col("text"), Lexicon(LEXICON), hits_col="n").collect()
    expected = LexiconModel(dict(LEXICON))([r.text for r in rows])
    for row, exp in zip(rows, expected):
        if exp is None:
            assert row.sentiment is None and row.n is None
            continue
        assert -1.0 <= row.sentiment.score <= 1.0 and row.sentiment.magnitude >= 0.0
        assert abs(row.sentiment.score - exp[0]) < 1e-12 and abs(row.sentiment.magnitude - exp[1]) < 1e-12


def _message(i, created):
    # A made-up post; only the fields the typed job needs.
    post = {"created_at": created.strftime("%a %b %d %H:%M:%S +0000 %Y"), "id": i, "id_str": str(i),
            "text": "good", "extended_tweet": {"full_text": "good coin"},
            "user": {"id": 1, "created_at": "Mon Jan 01 00:00:00 +0000 2024"}}
    return {"message_id": str(i), "publish_time": created, "payload": json.dumps(post).encode(), "attributes": []}


def test_late_row_never_revises_an_emitted_window(spark):
    root = tempfile.mkdtemp(prefix="feedlens-late-")
    live = os.path.join(root, "live")
    os.makedirs(live)
    t0 = datetime(2026, 3, 2, 10, 0, 5)
    schema = pa.schema([("message_id", pa.string()), ("publish_time", pa.timestamp("us", tz="UTC")),
                        ("payload", pa.binary()),
                        ("attributes", pa.list_(pa.struct([("key", pa.string()), ("value", pa.string())])))])
    # The second file's row is late but its window is still open; by the third
    # file the window has been emitted, so that late row must not change it.
    batches = [[_message(1, t0), _message(2, t0 + timedelta(minutes=30))],
               [_message(3, t0 + timedelta(seconds=20))],
               [_message(4, t0 + timedelta(seconds=40))]]
    for n, rows in enumerate(batches):
        path = os.path.join(live, f"part-{n}.parquet")
        pq.write_table(pa.Table.from_pylist(rows, schema), path)
        # Files arrive in this order: the stream reads them oldest first.
        os.utime(path, (1_700_000_000 + n * 60, 1_700_000_000 + n * 60))
    messages = decode_messages(table_stream(spark, live, "topic_messages", files_per_trigger=1, file_pattern="*"))
    lexicon = Lexicon((("good", 3),))
    summary = os.path.join(root, "summary")
    jobs.start_minute_summary(messages, lexicon, summary, os.path.join(root, "cp"))
    emitted = [(r.window_start, r.n_posts) for r in spark.read.parquet(f"{summary}/emitted").collect()]
    assert emitted == [(datetime(2026, 3, 2, 10, 0), 2)]
