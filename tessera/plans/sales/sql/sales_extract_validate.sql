SELECT src_file, line_no, reason FROM s_quarantine
