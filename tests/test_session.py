import subprocess
import sys
import textwrap


def test_checkpoint_folder_from_session_setting(tmp_path):
    # a separate process, so the setting applies to a fresh SparkContext
    code = textwrap.dedent(f"""
        from pyspark.sql import SparkSession
        from lakeloom.session import checkpointed, shared_dir
        spark = (SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false")
                 .config("spark.checkpoint.dir", "{tmp_path}/ck").getOrCreate())
        assert shared_dir(spark, "x").endswith("/x") and "{tmp_path}/ck" in shared_dir(spark)
        assert checkpointed(spark.range(5)).count() == 5
        print("ok")
    """)
    out = subprocess.run([sys.executable, "-c", code], capture_output=True, text=True, timeout=300,
                         cwd=str(__import__("pathlib").Path(__file__).resolve().parents[1]))
    assert out.stdout.strip().endswith("ok"), out.stderr[-2000:]


def test_stored_tables_sit_under_the_configured_folder(spark):
    from lakeloom.session import shared_dir

    configured = spark.conf.get("spark.checkpoint.dir")
    assert shared_dir(spark, "warehouse") == configured.rstrip("/") + "/warehouse"
