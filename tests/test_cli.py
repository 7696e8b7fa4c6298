"""End-to-end CLI tests, from file ingestion to search results."""

from skuloom import cli
from skuloom.plans.current import current_catalog
from tests.support import collect_tuples
from tests.test_harvest import make_card_html
from tests.test_sources import HEADER, write_files


def test_ingest_files_then_search(spark, tmp_path, warehouse, capsys, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    price_list = (
        f"{HEADER}\nBeaker,AB-10001,Acme,,x5,10 zl,\nScale,AB-20002,Acme,pomiary,1,900,"
    )
    feed_dir = write_files(tmp_path / "lists", {"offer.csv": price_list})
    site_dir = write_files(
        tmp_path / "site",
        {"index.html": make_card_html("AB-2000Z", "Scale", "Weighs to the milligram.")},
    )

    cli.main(
        [
            "ingest",
            "--warehouse",
            warehouse.root,
            "--feed-folder",
            feed_dir,
            "--site",
            site_dir,
            "Acme",
            "AB-",
        ]
    )
    assert "|cards_fuzzy|1|" in capsys.readouterr().out.replace(" ", "")

    cli.main(
        [
            "search",
            "--warehouse",
            warehouse.root,
            "milligram",
            "--category",
            "aparatura pomiarowa",
        ]
    )
    output = capsys.readouterr().out
    assert "AB-20002" in output and "semantic" in output and "AB-10001" not in output


def test_jobs_use_current_catalog(spark, tmp_path, warehouse, capsys, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    def run_job(job, *args):
        cli.main([job, "--warehouse", warehouse.root, *args])
        return capsys.readouterr().out

    def get_search_texts():
        return dict(collect_tuples(current_catalog(warehouse), "sku", "search_text"))

    feed_dir = write_files(
        tmp_path / "lists",
        {"1.csv": f"{HEADER}\nBeaker,AB-10001,Acme,,,,\nScale,CD-20002,Codex,,,,"},
    )
    acme_site = write_files(
        tmp_path / "a",
        {
            "1.html": make_card_html("AB-10001", description="Low")
            + make_card_html("AB-77777", "Flask")
        },
    )
    codex_site = write_files(
        tmp_path / "b", {"1.html": make_card_html("CD-20002", "Scale", "Fine")}
    )
    run_job("normalize", "--feed-folder", feed_dir)
    assert "|new|1|2|1|0|1|1|0|0|" in run_job(
        "preview", "--site", acme_site, "Acme", "AB-"
    ).replace(" ", "")
    run_job("harvest", "--site", acme_site, "Acme", "AB-")
    run_job("harvest", "--site", codex_site, "Codex", "CD-")
    run_job("upsert", "--feed-folder", feed_dir)
    assert "already holds" in run_job("harvest", "--site", codex_site, "Codex", "CD-")
    assert get_search_texts() == {
        "AB-10001": "Beaker | Acme | Low",
        "AB-77777": "Flask",
        "CD-20002": "Scale | Codex | Fine",
    }

    run_job(
        "normalize",
        "--feed-folder",
        write_files(
            tmp_path / "new", {"1.csv": f"{HEADER}\nBalance,CD-20002,Codex,,,,"}
        ),
    )
    assert "Balance" in run_job("search", "CD-20002")
    run_job("harvest", "--site", codex_site, "Codex", "CD-")
    assert get_search_texts() == {"CD-20002": "Balance | Codex | Fine"}
