"""End-to-end CLI tests, from raw files to linked person records. All files are synthetic."""

import json
import shutil

import pytest

from hearthlink.cli import main
from hearthlink.sources.sheets import read_sheet
from tests.support.builders import page
from tests.support.compare import assert_rows
from tests.support.office import make_download, entry, url_line


def test_import_review_and_ingest(spark, tmp_path):
    entries = [
        entry(survey_num, module)
        for survey_num in (1, 2)
        for module in ("hhm", "wo", "men")
    ]
    country = {"Code": "NA", "CountryName": "Arland", "ISO3_CountryCode": "XAA"}
    raw_inputs = {
        "country_dim": '\ufeffID,NAME\r\nXAA,"Arland, Republic of"\r\n',
        "submissions": "VALUE,NOTE\n1,Arland MCS 2002. Table 1\n2,\n",
        "url_list": "\n".join(url_line(catalog_entry)[0] for catalog_entry in entries),
        "catalog_pages": page(*entries).replace("CountryCode", "Code"),
        "catalog_countries": json.dumps({"Data": [country, country]}, indent=2),
    }
    for table, text in raw_inputs.items():
        (tmp_path / table).write_bytes(text.encode())
    (tmp_path / "landed_archives").mkdir()

    data_arg = f"--data={tmp_path}/tables"
    out_dir = tmp_path / "out"
    name_args = [
        "--name=iso3=ID",
        "--name=country_name=NAME",
        "--name=CountryCode=Code",
    ]
    for table in [*raw_inputs, "landed_archives"]:
        main(["import", table, str(tmp_path / table), data_arg, *name_args])

    run_args = [
        "run",
        data_arg,
        f"--out={out_dir}",
        "--marker=MCS",
        "--alias=Arland=Arland, Republic of",
    ]
    main(run_args)
    shutil.copytree(out_dir / "review_sheet", out_dir / "reviewed_sheet")
    main(run_args)
    assert read_sheet(spark, f"{out_dir}/manifest", "url string").count() == 3

    for name, content in [
        make_download(1, "hhm"),
        make_download(1, "wo"),
        ("f1mendt.zip", b""),
    ]:
        (tmp_path / "landed_archives" / name).write_bytes(content)
    main(["register", str(tmp_path / "landed_archives"), data_arg])
    main(run_args)
    status_df = read_sheet(
        spark, f"{out_dir}/results/run", "survey_key string, status string"
    )
    assert_rows(status_df, [("XAA_2001", "partial")])
    outcomes_df = read_sheet(
        spark, f"{out_dir}/reports/stata_files", "module string, outcome string"
    )
    assert_rows(outcomes_df, [("hhm", "read"), ("wo", "read"), ("men", "bad_archive")])


def test_help_describes_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert "weighted literacy rate" in capsys.readouterr().out
