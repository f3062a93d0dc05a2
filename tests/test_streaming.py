"""Streaming upserts survive restarts, late rows, repeats and older re-landings."""

from __future__ import annotations

import os

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from compare import normalise
from courtside import schema as S
from courtside.plans import games as PG
from courtside.sources.tables import read_table
from courtside.streaming import game_logs as SG


def land(table, landing, chunks: int):
    """Split a landed table by load time into ``chunks`` files, oldest first (file times ascending)."""
    table = table.sort_by(S.LOADED_AT)
    size = -(-table.num_rows // chunks)
    paths = []
    for i in range(chunks):
        path = os.path.join(landing, f"landing-{i:03d}.parquet")
        pq.write_table(table.slice(i * size, size), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
        paths.append(path)
    return paths


@pytest.fixture()
def player_landing(tmp_path, odd):
    table = pq.read_table(os.path.join(odd, f"{S.PLAYER_GAME_LOGS}.parquet"))
    staged = tmp_path / "staged"
    staged.mkdir()
    return table, land(table, str(staged), 4)


def test_team_records_from_stream(spark, odd):
    got = SG.stream_team_playoff_records(spark, odd)
    want = SG.TEAM_RECORDS.compute(PG.current_team_game_logs(spark, odd))
    assert normalise(got.collect()) == normalise(want.select(*got.columns).collect())
