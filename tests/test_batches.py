import gc
import sys
from types import ModuleType

import pytest

from riskframe.functions.batches import freeze_gc_after_imports


def test_freezes_gc_only_after_new_imports_without_scanning_frozen_objects(
    monkeypatch, request
):
    freeze_calls, original_freeze = [], gc.freeze
    request.addfinalizer(gc.unfreeze)
    monkeypatch.setattr(
        gc, "freeze", lambda: freeze_calls.append(1) or original_freeze()
    )
    monkeypatch.setattr(
        gc, "get_freeze_count", lambda: pytest.fail("walked through all frozen objects")
    )
    for import_count in (1, 2):
        monkeypatch.setitem(
            sys.modules, f"late_import_{import_count}", ModuleType("late_import")
        )
        freeze_gc_after_imports()
        freeze_gc_after_imports()
        assert len(freeze_calls) == import_count
