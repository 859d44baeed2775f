import subprocess
import sys


def test_cli_rating_statistics(sf0001, tmp_path):
    out = tmp_path / "stats"
    cmd = [sys.executable, "-m", "kestrel.cli", "rating-statistics", "--input", sf0001, "--output", str(out),
           "--master", "local[2]"]
    subprocess.run(cmd, check=True, capture_output=True, timeout=600)
    for name in ("movie_counts", "monthly_counts", "movie_average"):
        assert (out / name / "_SUCCESS").exists()
    # Running again overwrites in place.
    subprocess.run(cmd, check=True, capture_output=True, timeout=600)
    assert (out / "movie_counts" / "_SUCCESS").exists()


def test_cli_traffic_from_tsv(tmp_path):
    src = tmp_path / "log.tsv"
    src.write_text("5\ta\t10\t1\n2\ta\t5\t1\n3\tb\t15\t9\n4\tc\t15\t9\n")
    out = tmp_path / "out"
    subprocess.run([sys.executable, "-m", "kestrel.cli", "device-traffic", "--input", str(src), "--output", str(out),
                    "--format", "tsv", "--master", "local[2]"], check=True, capture_output=True, timeout=600)
    assert (out / "device_ranking" / "_SUCCESS").exists()


def test_cli_stream_jobs(sf0001, tmp_path):
    topic = f"{sf0001}/topic_records.parquet"
    for job in ("click-counters", "rating-events"):
        out = tmp_path / job
        subprocess.run([sys.executable, "-m", "kestrel.cli", job, "--input", topic, "--output", str(out),
                        "--master", "local[2]"], check=True, capture_output=True, timeout=600)
        assert (out / "checkpoint" / "commits").is_dir()
    assert any(p.name.startswith("version=") for p in (tmp_path / "click-counters" / "counters").iterdir())
    assert any(p.name.startswith("version=") for p in (tmp_path / "rating-events" / "events").iterdir())
