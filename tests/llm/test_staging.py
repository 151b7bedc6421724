import pickle
import subprocess
import sys
from riskframe.llm.queries import read_table
from riskframe.llm.staging import scratch_tables, stored
from riskframe.session import get_checkpoint_dir
from riskframe.sources.files import Files

# Unpickles worker payloads without riskframe available. Broadcast values are included, so their handles can be stubbed.
BARE_WORKER_SCRIPT = """
import pickle, sys
from pyspark.core import broadcast
broadcast._from_id, sys.modules["riskframe"] = int, None
[*map(pickle.loads, pickle.load(sys.stdin.buffer))]
"""


def test_scratch_tables_cleans_up_only_its_own_tables_and_preserves_session_config(
    spark,
):
    original_conf = spark.conf.getAll
    outer_df = stored(spark.range(3), "probe")
    with scratch_tables(spark):
        assert stored(outer_df.distinct(), "probe").count() == 3
    assert (
        len(Files(spark).matching(get_checkpoint_dir(spark), "riskframe-probe-*")) == 1
    )
    assert outer_df.count() == 3 and spark.conf.getAll == original_conf
