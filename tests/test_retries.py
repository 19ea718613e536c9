import json
import os
import subprocess
import sys


def test_numbering_survives_failed_tasks():
    script = os.path.join(os.path.dirname(os.path.abspath(__file__)), "retry_job.py")
    out = subprocess.run([sys.executable, script], capture_output=True, text=True, timeout=600)
    assert out.returncode == 0, out.stderr[-2000:]
    result = json.loads(out.stdout.strip().splitlines()[-1])
    assert result.pop("failed_tasks") >= 2
    assert result == {"ids_gapless": True, "ordered": True, "complete": True}
