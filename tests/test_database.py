"""Tests for JDBC reads, using the embedded Derby database that ships with Spark so no server or port is needed."""

import re

from ordermart.cli import main
from ordermart.sources.exports import Exports
from ordermart.sources.schemas import PAYMENTS


def test_validate_runs_source_checks_directly_on_database(
    spark, tidy_dir, tmp_path, capsys
):
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    url = "jdbc:derby:memory:source_checks;create=true"
    tables = dict(Exports(spark, tidy_dir))
    # Derby ignores trailing spaces in comparisons, but the checks must treat "s2 " and "s2" as different keys.
    tables["sellers"] = tables["sellers"].replace("s2", "s2 ")
    for name, df in tables.items():
        df.write.jdbc(url, name)
    assert main(["validate", str(tmp_path / "warehouse"), "--database", url]) == 0
    assert re.findall(r"(\w+) *\|([1-9])", capsys.readouterr().out) == [
        ("items_without_seller", "3")
    ]
    assert not (tmp_path / "warehouse").exists()
