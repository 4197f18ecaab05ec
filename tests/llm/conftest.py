from tests import conftest as shared

spark = shared.spark
scratch = shared.scratch
sf001 = shared.sf001
sf0001 = shared.sf0001
odd_dir = shared.odd_dir
