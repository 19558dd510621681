"""Input sources for deliveries: directories, 7z archives, and tables of lines or whole files.

Every source produces a *lines* DataFrame with ``delivery``, ``file_path``, ``line_no`` (the order within the
file) and ``line``. A row with a null ``line`` represents a file with no records.
"""
