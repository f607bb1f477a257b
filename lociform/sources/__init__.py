"""Readers.  Text sources are handled as line tables ``(file, line_no, line)``.

A line table holds one row per text line: the file's name, the 1-based line
number and the line without its newline.  ``read_text_lines`` builds one from
files on disk; the parsers below turn line tables into typed records, so the
same code serves files and tables that already hold lines.
"""
