SELECT delivery, file_path, record_no, line_no, line FROM records WHERE record_no <= 5
