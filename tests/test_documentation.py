from pathlib import Path

from tablewatch import queries


def test_job_list_is_up_to_date():
    lines = (
        (Path(__file__).parents[1] / "JOBS.md").read_text(encoding="utf-8").splitlines()
    )
    documented_jobs = {line for line in lines if line.startswith("| `")}
    assert documented_jobs == {
        f"| `{name}` | {query.__doc__} |"
        for name, query in queries.discover_queries().items()
    }
