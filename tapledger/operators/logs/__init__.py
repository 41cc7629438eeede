"""Worker log analysis. A record is a line starting with a timestamp, plus any continuation lines without one."""
