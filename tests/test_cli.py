import pytest

from leadrank import cli
from leadrank.sources.publishing import read_published


def test_help_describes_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(job.__name__ in help_text for job in cli.JOBS)


def test_report_is_published_under_job_name(spark, sample_dir, out_dir):
    cli.main(
        ["hypothesis_board", "--data", sample_dir, "--out", out_dir, "--show", "0"]
    )
    assert read_published(spark, f"{out_dir}/hypothesis_board").count() == 17


def test_call_list_preview_starts_with_top_ranked_row(
    spark, sample_dir, out_dir, capsys
):
    cli.main(["top_call_list", "--data", sample_dir, "--out", out_dir, "--show", "1"])
    top_row = read_published(spark, f"{out_dir}/top_call_list").first()
    assert top_row.ranking == 1 and str(top_row.id) in capsys.readouterr().out


def test_budget_report_applies_calls_and_sale_value_options(spark, sample_dir, out_dir):
    options = ["--calls", "300", "30000", "--sale-value", "7", "--show", "0"]
    cli.main(["budget_report", "--data", sample_dir, "--out", out_dir, *options])
    rows = (
        read_published(spark, f"{out_dir}/budget_report")
        .filter("budget LIKE 'calls%'")
        .collect()
    )
    assert {row.calls for row in rows} == {300, 30_000}
    assert all(
        row.revenue_gain == 7 * (row.found_model - row.found_random) for row in rows
    )


@pytest.mark.parametrize("job", ["roc_auc", "top_call_list"])
def test_unsupported_job_option_is_rejected(job, capsys):
    with pytest.raises(SystemExit):
        cli.main([job, "--data", "anywhere", "--calls", "1", "2"])
    assert job in capsys.readouterr().err
