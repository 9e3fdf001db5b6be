-- The enrolment history with the UTC date of each stamp.
SELECT *, make_timestamp(epoch_us(updated_at))::DATE AS day FROM wh_enrolment_history
