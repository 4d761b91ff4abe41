select file_name, side, line_no, agent_code, section_name, first_line_no from hot_sectioned_records
