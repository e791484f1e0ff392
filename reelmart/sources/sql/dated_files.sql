SELECT *, make_timestamp(epoch_us(landed_at))::DATE AS landed_on FROM {delivered_files}
