"""Delimited transaction files: columns by each file's header, missing files, bad amounts."""

import pytest

from cardwatch.sources.delimited import read_transaction_files

HEADER = "transaction_id;transaction_date;amount;card_num;oper_type;oper_result;terminal"


def test_columns_follow_each_files_own_header(spark, tmp_path):
    # Made-up lines; the second file has another order and a further column.
    (tmp_path / "transactions_01032025.txt").write_text(f"{HEADER}\n007;2025-03-01 10:00:00; 5,50;c1;PAYMENT;SUCCESS;T1\n")
    (tmp_path / "transactions_02032025.txt").write_text(
        "terminal;card_num;extra;transaction_id;transaction_date;amount;oper_type;oper_result\nT2;c2;x;008;2025-03-02 10:00:00;7;PAYMENT;;\n".replace(";;\n", ";\n"))
    rows = {r.transaction_id: r for r in read_transaction_files(spark, str(tmp_path)).collect()}
    assert (rows["007"].terminal, rows["007"].card_num, str(rows["007"].amount)) == ("T1", "c1", "5.50")
    assert (rows["008"].terminal, rows["008"].card_num, rows["008"].oper_result) == ("T2", "c2", None)
    with pytest.raises(FileNotFoundError, match="transactions_03032025.txt"):
        read_transaction_files(spark, str(tmp_path), expected=["transactions_01032025.txt", "transactions_03032025.txt"])


@pytest.mark.parametrize("amount", ["abc", "", "1" * 20])
def test_an_amount_that_the_fact_cannot_hold_fails(spark, tmp_path, amount):
    (tmp_path / "transactions_01032025.txt").write_text(f"{HEADER}\n1;2025-03-01 10:00:00;{amount};c;P;S;T\n")
    with pytest.raises(Exception, match="not a valid amount"):
        read_transaction_files(spark, str(tmp_path)).collect()
