"""Check that multi-step jobs do not accumulate garbage from completed steps on the Spark driver."""

import shutil
import subprocess

import pytest

from emberline.llm import shuffles


@pytest.mark.parametrize("step", [shuffles.settle, shuffles.stored])
def test_step_garbage_collects_objects_from_earlier_steps(spark, monkeypatch, step):
    monkeypatch.setattr(shuffles, "_next_collection", 0.0, raising=False)
    reference_cycle = [spark._jvm.java.util.Random()]
    reference_cycle.append(reference_cycle)
    weak_ref = spark._jvm.java.lang.ref.WeakReference(reference_cycle[0])
    # Once the object has survived a full GC, the frequent minor GCs will not collect it.
    spark._jvm.System.gc()
    del reference_cycle
    # Retry because Python notifies the JVM of released objects asynchronously.
    for _ in range(30):
        shuffles._next_collection = 0.0
        assert step(spark.range(3)).count() == 3
        if weak_ref.refersTo(None):
            break
    assert weak_ref.refersTo(None)


def test_native_heap_is_trimmed_when_jvm_supports_it(spark):
    jvm = spark._jvm
    jcmd = shutil.which("jcmd", path=f"{jvm.System.getProperty('java.home')}/bin")
    pid = str(spark.sparkContext._gateway.proc.pid)
    supported_commands = (
        subprocess.run(
            [jcmd, pid, "help"], capture_output=True, text=True, check=True
        ).stdout
        if jcmd
        else ""
    )
    assert (
        shuffles.trim_native_heap(spark)
        or "System.trim_native_heap" not in supported_commands
    )
