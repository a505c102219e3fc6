import weakref

import numpy as np

from squallmark.llm.workers import release_worker_memory, resident


def test_resident_object_is_cached_until_memory_is_released():
    cached_ref = weakref.ref(resident(np.zeros, 1000))
    assert resident(np.zeros, 1000) is cached_ref()
    release_worker_memory()
    assert cached_ref() is None


def test_evicted_object_remains_valid_while_in_use():
    in_use = resident(np.ones, 1000)
    release_worker_memory()
    assert in_use.sum() == 1000 and resident(np.ones, 1000) is not in_use
