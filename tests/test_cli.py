"""The command line runs the jobs end to end (file contents made up)."""

import os

from feedsmith.__main__ import main


def test_cli_grades_and_feed(spark, scratch):
    folder = f"{scratch}/in"
    os.makedirs(folder)
    with open(f"{folder}/grades_a.csv", "w", encoding="utf-8") as f:
        f.write("student;section;Comments lab 7;Comments lab 8;Comments lab 9;Comments lab 10;Comments lab 11;pts;remark\n"
                "u1;S1;Good, 10pts;;x;1pts;2pts;3;r\n")
    with open(f"{folder}/articles1.csv", "w", encoding="utf-8") as f:
        f.write(",id,title,publication,author,date,year,month,url,content\n1,2,T,P,A,d,y,m,u,c\n3,4,T,,A,d,y,m,u,c\n")
    assert main(["grades", "--input", folder, "--target", f"{scratch}/clean"]) == 0
    with open(next(os.path.join(f"{scratch}/clean", n) for n in os.listdir(f"{scratch}/clean") if n.startswith("part-"))) as f:
        written = f.read().splitlines()
    assert written[1] == 'u1,S1,10pts,,"",1pts,2pts,3,r'
    assert main(["feed-batch", "--input", folder, "--sink", f"{scratch}/sink", "--as-of", "2024-02-01 00:00:00"]) == 0
    assert spark.read.parquet(f"{scratch}/sink").count() == 1
    assert main(["feed-quarantine", "--input", folder, "--out", f"{scratch}/q", "--as-of", "2024-02-01 00:00:00"]) == 0
    assert spark.read.parquet(f"{scratch}/q/outcome=rejected").count() == 1
    assert main(["feed-kafka", "--input", folder, "--topic", "t", "--brokers", "b:9094", "--user", "u",
                 "--password-env", "FEEDSMITH_TEST_UNSET_PASSWORD"]) == 2
