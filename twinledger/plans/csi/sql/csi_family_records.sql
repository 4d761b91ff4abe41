select * from csi_stripped_records join csi_file_identity using (file_name, side) where family <> 'other'
