select file_name, side, line_no, trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) as record,
       record[1:3] as record_key
from csi_lines
where record <> ''
