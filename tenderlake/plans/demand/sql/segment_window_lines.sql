SELECT tender_no, line_no, segment, segment_name, published_on, window_start FROM window_lines
