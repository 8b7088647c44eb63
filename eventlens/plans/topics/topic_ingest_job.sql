SELECT partition_no, record_offset, line FROM $text_records
