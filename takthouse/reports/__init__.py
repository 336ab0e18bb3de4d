"""Plant reports. Each returns a lazy, unsorted DataFrame.

Reports that take `data` accept a warehouse folder, a folder of raw tables or an already opened `Star`, and return the
same result for each. Reports that take `source_folder` need detail that is only available in the raw tables.
"""
