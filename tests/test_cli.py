"""Test running queries, batch jobs and streaming jobs from the CLI."""

import inspect

import pytest

from phasorlake import cli
from phasorlake.sources.store import Store
from tests.builders import Pmu, config_frame, data_frame
from tests.support import land, collect_rows

SENT_FRAMES = [
    config_frame(Pmu(), Pmu()),
    data_frame(Pmu().measure(freq=50.25), Pmu().measure(freq=49.5)),
]


@pytest.mark.parametrize("job", cli.JOBS, ids=lambda job: job.__name__)
def test_every_required_parameter_has_an_option(job, capsys):
    with pytest.raises(SystemExit):
        cli.main([job.__name__, "--help"])
    usage = capsys.readouterr().out
    for name, parameter in inspect.signature(job).parameters.items():
        is_required = (
            parameter.default is parameter.empty
            and parameter.kind != parameter.VAR_KEYWORD
        )
        assert not is_required or name == "spark" or f"--{name} " in usage


def test_query_and_batch_job(spark, tmp_path):
    frames_path = tmp_path / "frames.parquet"
    output_dir = str(tmp_path / "output")
    land(
        frames_path,
        "frames",
        [("s", seq, data, 0) for seq, data in enumerate(SENT_FRAMES)],
    )
    cli.main(
        [
            "query",
            "classify_frames",
            "--data",
            str(tmp_path),
            "--output",
            output_dir,
            "--format",
            "csv",
        ]
    )
    cli.main(
        [
            "write_frequency_series",
            "--frames",
            str(frames_path),
            "--output",
            output_dir,
            "--pmu-index",
            "2",
        ]
    )
    store = Store(spark, output_dir)
    assert sorted(collect_rows(store.read("classify_frames").select("frame_type"))) == [
        ("Config-2",),
        ("Data",),
    ]
    assert store.read("frequency_series").first().freq_hz == 49.5


def test_stream_from_capture_folder(spark, tmp_path, capsys):
    (tmp_path / "recorded" / "s").mkdir(parents=True)
    (tmp_path / "recorded" / "s" / "0.bin").write_bytes(b"".join(SENT_FRAMES))
    path_args = [
        "--output",
        str(tmp_path / "output"),
        "--checkpoint",
        str(tmp_path / "checkpoint"),
    ]
    cli.main(
        [
            "frequency_stream",
            "--chunks",
            f"captures:{tmp_path}/recorded",
            *path_args,
            "--catch-up",
            "--show",
        ]
    )
    assert "50.25" in capsys.readouterr().out
